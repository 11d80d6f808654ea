"""Reading the four travel tables with their declared schemas.

A table is accepted only when every declared column is present with exactly its declared type;
extra columns are ignored. Reading keeps every value as delivered: cleaning belongs to the
transforms, where it is visible and tested.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfare.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or carries it under another type."""


class TravelTables(NamedTuple):
    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` in declared order.

    Raises ``SchemaMismatch`` naming every missing or mistyped column.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the four travel tables from ``base_dir`` and check its schema."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(base_dir, name)), schema, name)


def read_travel_tables(spark: SparkSession, base_dir: str) -> TravelTables:
    """Read users, sessions, flights and hotels from ``base_dir``, each checked."""
    return TravelTables(
        users=read_table(spark, base_dir, "users"),
        sessions=read_table(spark, base_dir, "sessions"),
        flights=read_table(spark, base_dir, "flights"),
        hotels=read_table(spark, base_dir, "hotels"),
    )


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per ``session_id``.

    Rows sharing a ``session_id`` are repeated deliveries of the same session, identical in every
    column, so distinct rows are distinct sessions. ``distinct`` runs as a hash aggregate on the
    row, combining copies map-side before the shuffle, so even a session delivered millions of
    times ships at most one row per input partition. Select the needed columns first: the
    de-duplication then shuffles only those.
    """
    return sessions.distinct()
