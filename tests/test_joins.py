"""The skew-safe lookup join against a plain join, with hot and NULL keys."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from wayfare.operators.joins import hot_keys_by_count, lookup_join


def _fact(spark):
    # One key holds a third of the rows; many rows have a NULL key.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 5 == 0 else i % 40)) for i in range(3000)]
    return spark.createDataFrame(rows, "row_id long, k long")


def _dim(spark):
    return spark.createDataFrame([(k, f"v{k}", None if k % 7 == 0 else k * 10) for k in range(1, 30)],
                                 "k long, label string, amount long")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_left_and_inner_match_plain_join(spark):
    fact, dim = _fact(spark), _dim(spark)
    hot = hot_keys_by_count(fact, "k", threshold=100)
    assert [r.k for r in hot.collect()] == [1]
    for how in ("left", "inner"):
        got = lookup_join(fact, dim, "k", ["label", "amount"], how=how, hot_keys=hot, spread_by=["row_id"])
        plain = fact.join(dim, "k", how).select("row_id", "k", "label", "amount")
        assert _sorted(got.select("row_id", "k", "label", "amount")) == _sorted(plain)
        no_hot = lookup_join(fact, dim, "k", ["label", "amount"], how=how, spread_by=["row_id"])
        assert _sorted(no_hot.select("row_id", "k", "label", "amount")) == _sorted(plain)


def test_hot_and_null_rows_spread_over_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    # Plain shuffle joins, fixed partitions: what a large keyed table gets on a cluster.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, dim = _fact(spark), _dim(spark)
        hot = hot_keys_by_count(fact, "k", threshold=100)
        joined = lookup_join(fact, dim, "k", ["label"], how="left", hot_keys=hot, spread_by=["row_id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        # A plain join puts the hot key's 1000 rows (or the NULL keys) into one task.
        assert max(sizes) < 700
        plain = fact.join(dim, "k", "left")
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert max(plain_sizes) >= 1000
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            joined.explain()
        assert "BroadcastHashJoin" in plan.getvalue()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_frequent_keys_bounded_and_complete(spark):
    from wayfare.operators.joins import frequent_keys

    # 20,000 distinct rare keys plus two keys holding a third and a tenth of the rows.
    rows = [(i,) for i in range(20_000)] + [(-1,)] * 12_000 + [(-2,)] * 3_600
    fact = spark.createDataFrame(rows, "k long").repartition(8)
    keys = {r.k for r in frequent_keys(fact, "k", 1e-3).collect()}
    assert {-1, -2} <= keys
    assert len(keys) <= 1000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_keys_without_a_row_spread_too(spark, how):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, -5 if i % 3 == 0 else i % 50) for i in range(3000)]
        fact = spark.createDataFrame(rows, "row_id long, k long")
        dim = spark.createDataFrame([(i, f"l{i}") for i in range(50)], "k long, label string")
        joined = lookup_join(fact, dim, "k", ["label"], how=how, hot_keys=hot_keys_by_count(fact, "k", threshold=100), spread_by=["row_id"])
        labels = {(r.row_id, r.label) for r in joined.collect()}
        assert labels == {(i, None if k < 0 else f"l{k}") for i, k in rows if how == "left" or k >= 0}
        if how == "left":
            sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
            assert max(sizes) < 900
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
