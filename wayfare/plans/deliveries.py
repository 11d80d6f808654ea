"""Sessions as they are delivered: several versions of one session, of which the last received counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources import schemas
from wayfare.sources.keyed import KeyedTable

COLUMNS = schemas.SESSIONS.names


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Each session as its last delivery has it, NULLs included; values of different deliveries are never mixed."""
    newest = deliveries.groupBy("session_id").agg(F.max_by(F.struct(*COLUMNS), "received_at").alias("row"))
    return newest.select("row.*")


def session_store(spark: SparkSession, path: str) -> KeyedTable:
    """The stored sessions at ``path``, cut by the month in which they start."""
    return KeyedTable(spark, path, schemas.SESSIONS, "session_id", F.date_format("session_start", "yyyy-MM"))


def each_once(stored: DataFrame) -> DataFrame:
    """Stored sessions without copies: only rows that have no id to be merged by can be repeated."""
    return stored.where(F.col("session_id").isNotNull()).unionByName(stored.where(F.col("session_id").isNull()).distinct())


def conflicting_copies(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, session_id, versions, differing_columns): sessions whose rows in one table are not all alike.

    Copies are combined before the rows of a session meet. A column differs if its values, compared by a
    64-bit hash with NULL as a value of its own, have different extremes.
    """

    def of_table(name: str, rows: DataFrame) -> DataFrame:
        marks = {c: F.xxhash64(F.col(c), F.col(c).isNull()) for c in COLUMNS[1:]}
        rows = rows.select(*COLUMNS).distinct().select("session_id", *(mark.alias(c) for c, mark in marks.items()))
        extremes = [f(c).alias(f"{f.__name__}_{c}") for c in marks for f in (F.min, F.max)]
        found = rows.groupBy("session_id").agg(F.count("*").alias("versions"), *extremes).where(F.col("versions") > 1)
        names = F.array(*(F.when(F.col(f"min_{c}") != F.col(f"max_{c}"), F.lit(c)) for c in marks))
        return found.select(F.lit(name).alias("tbl"), "session_id", "versions", F.array_compact(names).alias("differing_columns"))

    return reduce(DataFrame.unionByName, (of_table(name, rows) for name, rows in tables.items()))
