"""Session settings applied by the command-line runner."""

from __future__ import annotations

from wayfare.config import apply_cluster_settings


def test_settings_keep_what_the_session_was_started_with(spark):
    applied = apply_cluster_settings(
        spark,
        {"spark.sql.shuffle.partitions": "9999", "spark.sql.adaptive.skewJoin.enabled": "true"},
    )
    assert applied == {"spark.sql.adaptive.skewJoin.enabled": "true"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
