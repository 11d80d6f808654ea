"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

E-mail addresses, network addresses, payment cards and phone numbers are always reported; account
numbers, identity numbers and birth dates only when their score, raised by words such as "iban"
or "born" near them, reaches a threshold. In a list or a column, the words near one item or in the
heading count for the items that follow.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from wayfare.llm.spans import Span, find_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birth")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from its later ones, so only first digits are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_BIRTH = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][01]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

#: Score of a span by itself, and the words near it that raise the score.
CONTEXT = {
    "email": (0.9, "mail contact write"), "ip": (0.6, "ip address host server client"),
    "card": (0.8, "card visa mastercard credit payment"), "phone": (0.7, "phone tel call mobile fax"),
    "iban": (0.8, "iban account bank konto cuenta compte"), "ssn": (0.4, "ssn social security"),
    "birth": (0.2, "born birth birthday dob geboren nacido né née"),
}
_CONTEXT = {k: re.compile(rf"\b(?:{'|'.join(words.split())})", re.I) for k, (_, words) in CONTEXT.items()}
WINDOW = 40
_QUOTED = re.compile(r'"[^"\n]*"')
_DELIMITER = re.compile(r"[\t|;,\x20]")
_WORD = re.compile(r"[^\W\d_]+")
#: Small words that may stand between two items of a list, besides names.
_JOINS = frozenset("and or und oder et ou y o e de di la van der von".split())


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of international account numbers."""
    iban = iban.replace(" ", "")
    return 15 <= len(iban) <= 34 and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``local@domain``, looking back from each @ so that long words cost no more."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        # only the local part just before this @ can start a match
        start = _local_start(text, done, at)
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
            done = match.end()
        at = text.find("@", max(done, at + 1))
    return found


def _local_start(text: str, done: int, at: int) -> int:
    step, start = 64, at
    while start > done:
        piece = text[max(done, start - step) : start]
        kept = len(piece) - len(piece.rstrip(_LOCAL))
        start -= kept
        if kept < len(piece):
            break
        step *= 2
    return start


def _valid_ip(match: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))


def _numbers(text: str) -> list[tuple[str, int, int]]:
    """Kinds that contain digits, checked but not yet scored."""
    found = [("ip", *m.span()) for m in _IP.finditer(text) if _valid_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    found += [("iban", *m.span()) for m in _IBAN.finditer(text) if mod97(m[0])]
    found += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    return found + [("birth", *m.span()) for m in _BIRTH.finditer(text)]


class _Tables:
    """Successive lines with equally many of one delimiter; the first of them may be a heading."""

    def __init__(self, text: str) -> None:
        self.text = _QUOTED.sub(lambda m: _DELIMITER.sub("_", m[0]), text)
        self.starts: list[int] = []
        self.tables: list[tuple[int, str, list[str]]] = []
        self.counted = (-1, 0)
        start, top, delimiter, heading = 0, 0, "", [""]
        for line in self.text.split("\n"):
            if not delimiter or line.count(delimiter) != len(heading) - 1:
                top, delimiter = start, next((d for d in "\t|;, " if d in line), "")
                heading = line.split(delimiter) if delimiter else [line]
            self.starts.append(start)
            self.tables.append((top, delimiter, heading))
            start += len(line) + 1

    def cell(self, at: int) -> tuple[int, tuple[int, int], str]:
        """Start of the line, the column (start of its table and number), and what stands at the column's top."""
        line = bisect_right(self.starts, at) - 1
        start, (top, delimiter, heading) = self.starts[line], self.tables[line]
        # places come in order, so each piece of a long line is counted once
        seen, number = self.counted if start <= self.counted[0] <= at else (start, 0)
        number += self.text.count(delimiter, seen, at) if delimiter else 0
        self.counted = at, number
        return start, (top, number), heading[number].replace("_", " ")


def _in_list(between: str) -> bool:
    """Whether only separators, numbers and names part two items."""
    return len(between) <= WINDOW and all(not w[0].islower() or w in _JOINS for w in _WORD.findall(between))


def _with_context(text: str, found: list[tuple[str, int, int]], threshold: float) -> Iterator[tuple[str, int, int, bool]]:
    """The spans, by start within each kind, and whether words near them, their list or their column tell the kind."""
    tables = None
    last: dict[str, int] = {}
    columns: dict[tuple[str, tuple[int, int]], int] = {}
    for kind, start, end in found:
        context = _CONTEXT[kind]
        near = bool(context.search(text, max(0, start - WINDOW), start) or context.search(text, end, end + WINDOW))
        if CONTEXT[kind][0] < threshold and kind not in BASE_KINDS:
            near = near or kind in last and _in_list(text[last[kind] : start])
            tables = tables or _Tables(text)
            line, column, heading = tables.cell(start)
            near = near or columns.get((kind, column), line) < line or column[0] < line and bool(context.search(heading))
            if near:
                last[kind] = end
                columns.setdefault((kind, column), line)
        yield kind, start, end, near


def personal_data_in(text: str, threshold: float = 0.6) -> list[Span]:
    """All spans of one text by start, then kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += _numbers(text)
    spans = []
    for kind, start, end, near in _with_context(text, found, threshold):
        score = min(1.0, CONTEXT[kind][0] + 0.5 * near)
        if kind in BASE_KINDS or score >= threshold:
            spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of ``docs``: all personal data of its whole text.

    A null or empty text has no spans; repeated rows and null ids are kept as they come; other
    columns are ignored.
    """
    return find_spans(docs, personal_data_in, id_col, text_col)
