"""Secrets in texts: known credential formats, and literals that flow into names of secrets.

The scan reads source and configuration syntax (``name = "literal"``, ``name: literal``,
``name: type = b"literal"``, ``"name": "literal"``, ``name = PART + "literal"``) into pairs of a
name and its literals. A name assigned from other names takes over their literals, so a key built
from constants is found where its parts are written. A literal is reported when the name it reaches
is that of a secret and its characters look like a secret's rather than a word's or a placeholder's.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from wayfare.llm.spans import Span, find_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Parts of names that hold secrets, and how much each tells.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.7, "auth": 0.7, "signing": 0.6, "key": 0.6, "dsn": 0.6, "salt": 0.5,
}
_HINT = re.compile("|".join(SENSITIVE), re.I | re.A)
#: Letters that may stand before a quote: ``b"..."``, ``rb'...'``, ``r#"..."#``, ``$"..."``.
_PREFIX = r"(?:(?i:br|rb|fr|rf|[bfru])#{0,3}|[$@]{1,2})?"
_LITERAL = rf"""{_PREFIX}(?:"[^"\n]*"|'[^'\n]*')"""
_OPERAND = rf"(?:{_LITERAL}|[A-Za-z0-9_$][A-Za-z0-9_$./+=~-]*)"


def _type() -> str:
    """Types as in ``str``, ``Optional[str]``, ``string | null``, ``&'static str``, ``[u8; 16]`` and ``[]byte``."""
    inner = r"""[^\[\]<>="\n]{0,79}"""
    brackets = rf"[\[<]{inner}[\]>]"
    for _ in range(2):
        brackets = rf"[\[<]{inner}(?:{brackets}{inner}){{0,3}}[\]>]"
    # digits only as a width in bits, so that a value isn't taken for a type
    word = r"[A-Za-z_](?:[A-Za-z_.]|::){0,79}(?:8|16|32|64)?"
    one = rf"(?:&(?:'\w{{1,20}}\x20)?(?:mut\x20)?|\*)?(?:{word}(?:{brackets})?|{brackets}(?:{word})?)\??"
    return rf"{one}(?:[\x20\t]*\|[\x20\t]*{one}){{0,4}}"


#: ``: type =`` and ``string =``; close to the type, an equals sign may be the end of a value unless a quote follows.
_TYPED = rf"""[?!]?[\x20\t]*:[\x20\t]*{_type()}(?:[\x20\t]+=(?!=)|=(?=[\x20\t]*{_PREFIX}["']))|[\x20\t]+(?:\[[0-9.]*\]|\*)*(?:string|byte|rune|uint8)[\x20\t]*=(?!=)"""
_PAIR = re.compile(
    rf"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]{{0,79}})(?:{_TYPED}|["']?[\x20\t]*(?::=|=>|=(?!=)|:(?![:/])))[\x20\t]*(?P<value>{_OPERAND}(?:[\x20\t]*\+[\x20\t]*{_OPERAND})*)""",
    re.A,
)
_PART = re.compile(_OPERAND, re.A)
_CAMEL = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.A)
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|xxxx|\*{3}|<|\$\{|%\(|\{\{", re.I)

#: Placeholders are shorter than this, so one that two parts make together lies within so many letters of either.
_ACROSS = 12
_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")


def name_score(name: str) -> float:
    """How surely a variable of this name holds a secret, from 0 to 1."""
    return max((SENSITIVE.get(p.lower(), 0.0) for p in _CAMEL.findall(name)), default=0.0)


class Looks:
    """What a value looks like: its letters counted by code (modulo 128), their classes, and whether it is a placeholder or has spaces.

    The looks of two values give those of both put together, so a long chain of parts is never put together itself.
    """

    __slots__ = ("counts", "classes", "plain", "head", "tail")

    def __init__(self, value: str):
        self.counts = np.bincount(np.frombuffer(value.encode("utf-32-le", "replace"), "<u4") % 128, minlength=128).astype(float)
        self.classes = frozenset(c for c in _CLASSES if re.search(c, value))
        self.plain = bool(re.search(r"\s", value) or _PLACEHOLDER.search(value))
        self.head, self.tail = value[:_ACROSS], value[-_ACROSS:]

    def __add__(self, other: Looks) -> Looks:
        both = object.__new__(Looks)
        both.counts = np.minimum(self.counts + other.counts, 1e300)
        both.classes = self.classes | other.classes
        both.plain = self.plain or other.plain or bool(_PLACEHOLDER.search(self.tail + other.head))
        both.head, both.tail = (self.head + other.head)[:_ACROSS], (self.tail + other.tail)[-_ACROSS:]
        return both

    def score(self) -> float:
        """How random the value looks, from 0 to 1; short, spaced and placeholder values get 0."""
        length = self.counts.sum()
        if length < 8 or self.plain:
            return 0.0
        shares = self.counts[self.counts > 0] / length
        return min(1.0, -float((shares * np.log2(shares)).sum()) / 4) * (0.4 + 0.2 * min(len(self.classes), 3))


def literal_score(value: str) -> float:
    """How random the characters look, from 0 to 1 (see ``Looks``)."""
    return Looks(value).score()


def _literals(text: str, threshold: float) -> dict[tuple[int, int], float]:
    """Spans of the literals that reach a sensitive name, with their scores.

    Each assignment keeps only its own literals and the numbers of earlier assignments that it takes over.
    """
    latest: dict[str, tuple[int, Looks]] = {}
    parts: list[list[tuple[int, int] | int]] = []
    scores: list[float] = []
    for pair in _PAIR.finditer(text):
        own, looks = [], None
        for part in _PART.finditer(text, *pair.span("value")):
            start, end = part.span()
            if text[end - 1] not in "\"'" and part[0] in latest:
                number, look = latest[part[0]]
                own.append(number)
            else:
                at = (text.index(text[end - 1], start) + 1, end - 1) if text[end - 1] in "\"'" else (start, end)
                look = Looks(text[slice(*at)])
                own.append(at)
            looks = looks + look if looks else look
        sensitive = name_score(pair["name"]) if looks else 0.0
        score = sensitive * looks.score() if sensitive else 0.0
        scores.append(score if score >= threshold else 0.0)
        if looks:
            latest[pair["name"]] = (len(parts), looks)
        parts.append(own)
    found: dict[tuple[int, int], float] = {}
    # assignments take over earlier ones only, so one pass from the last to the first reaches all
    for number in reversed(range(len(parts))):
        for part in parts[number] if scores[number] else ():
            if isinstance(part, int):
                scores[part] = max(scores[part], scores[number])
            elif part[0] < part[1]:
                found[part] = max(found.get(part, 0.0), scores[number])
    return found


def secrets_in(text: str, threshold: float = 0.45) -> list[Span]:
    """All spans of one text by start, then kind; a literal inside another span isn't repeated."""
    pairs = "=" in text or ":" in text
    spans = [Span("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if pairs else []
    spans += [Span("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    spans += [Span("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    if pairs and _HINT.search(text):
        known = sorted((s.start, s.end) for s in spans)
        reach, at = -1, 0
        for (start, end), score in sorted(_literals(text, threshold).items()):
            while at < len(known) and known[at][0] <= start:
                reach, at = max(reach, known[at][1]), at + 1
            if end > reach:
                spans.append(Span("literal", start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of ``docs``: every secret of its whole text.

    A null or empty text has no spans; repeated rows and null ids are kept as they come; other
    columns are ignored.
    """
    return find_spans(docs, secrets_in, id_col, text_col)
