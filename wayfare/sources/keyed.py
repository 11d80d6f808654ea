"""A stored table with one row per key, brought up to date by merging new versions of rows.

The table is cut into parts (say, months). A merge rewrites only the parts whose rows change, in one new
version folder, and then lists those parts under that version; readers take each part from its latest listed
version. A merge that is cut off leaves its version unlisted, so the table stays as it was. Earlier
versions stay on disk until the table's owner removes them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.sources.sinks import write_table

_LISTED = "version string, part string"


class KeyedTable:
    """The table at ``path``, a folder that this class alone writes to; one writer at a time.

    ``part`` says which part a row belongs to, as text; there should be thousands of parts at most, as their names
    are gathered. A row may move to another part when it changes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, part: Column):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.part = F.coalesce(part.cast("string"), F.lit("none"))

    def versions(self) -> dict[str, str]:
        """The version that holds each part; empty before the first merge."""
        try:
            listed = self.spark.read.schema(_LISTED).parquet(f"{self.path}/parts")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        return {r["part"]: r["version"] for r in listed.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """All rows, or those of the given parts; other parts are not read."""
        return self._rows(self.versions(), parts).drop("part", "version")

    def _rows(self, versions: dict[str, str], parts: set[str] | None = None) -> DataFrame:
        held = defaultdict(list)
        for part, version in versions.items():
            if parts is None or part in parts:
                held[version].append(part)
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])
        if not held:
            return self.spark.createDataFrame([], stored)
        current = ((F.col("version") == version) & F.col("part").isin(names) for version, names in sorted(held.items()))
        return self.spark.read.schema(stored).parquet(f"{self.path}/rows").where(reduce(Column.__or__, current))

    def merge(self, newest: DataFrame) -> list[str]:
        """Put the rows of ``newest``, at most one per key, in the place of those with their keys; return the rewritten parts.

        Rows that are stored already as they are change nothing. Parts that the new rows don't belong to are
        searched for their keys only.
        """
        columns, versions = self.schema.names, self.versions()
        newest = newest.select(*columns, self.part.alias("part"))
        if not versions:
            return self._write(newest, set(), versions)
        newest = write_table(newest, "newest-rows")
        changed, touched = newest, set()
        home = {r["part"] for r in newest.select("part").distinct().collect()}
        if home:
            stored = self._rows(versions)
            moved = stored.where(~F.col("part").isin(list(home))).select(self.key, "part").join(newest.select(self.key), self.key, "left_semi")
            touched = {r["part"] for r in moved.select("part").distinct().collect()}
            old = self._rows(versions, home | touched).select(F.col(self.key).alias("old_key"), F.struct(*columns).alias("old"), F.col("part").alias("old_part"))
            changed = newest.join(old, F.col(self.key) == F.col("old_key"), "left").where(~F.struct(*columns).eqNullSafe(F.col("old")))
            changed = write_table(changed.select(*columns, "part", "old_part"), "changed-rows")
            touched = {r["old_part"] for r in changed.select("old_part").distinct().collect()} - {None}
        touched |= {r["part"] for r in changed.select("part").distinct().collect()}
        if touched:
            kept = self._rows(versions, touched).select(*columns, "part").join(changed.select(self.key), self.key, "left_anti")
            self._write(kept.unionByName(changed.select(*columns, "part")), touched, versions)
        return sorted(touched)

    def _write(self, rows: DataFrame, parts: set[str], versions: dict[str, str]) -> list[str]:
        """Write ``rows`` as the next version of ``parts``, which may be left empty, and of all parts that have rows; return them."""
        number = max((int(v.split("-")[0]) for v in versions.values()), default=0) + 1
        version = f"{number:09d}-{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.names, F.lit(version).alias("version"), "part")
        # rows of a part lie together, and AQE splits the large parts over tasks
        rows.hint("rebalance", "part").write.mode("append").partitionBy("version", "part").parquet(f"{self.path}/rows")
        written = self.spark.read.schema(_LISTED).parquet(f"{self.path}/rows").where(F.col("version") == version)
        found = sorted(parts | {r["part"] for r in written.select("part").distinct().collect()})
        if found:
            listed = self.spark.createDataFrame([(version, part) for part in found], _LISTED)
            listed.coalesce(1).write.mode("append").parquet(f"{self.path}/parts")
        return found
