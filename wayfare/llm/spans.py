"""Spans found in texts: running a finder over whole texts, and digests of what it found."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.text import slices


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive, in code points) of a text."""

    kind: str
    start: int
    end: int
    score: float


SPANS_DDL = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def find_spans(docs: DataFrame, find: Callable[[str], Iterable[Span]], id_col: str, text_col: str) -> DataFrame:
    """One row (id, spans) for each row of ``docs``; ``find`` gets whole texts, a null text as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[s._asdict() for s in find(t)] if t else [] for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("id"), pa.array(found, _SPANS)], ["id", "spans"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {id_type}, spans {SPANS_DDL}").withColumnRenamed("id", id_col)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def counted(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
