"""Writing results: materialised tables in the shared work folder and the CSV export."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SAFE = re.compile(r"[^A-Za-z0-9_.=-]+")


def work_dir(spark: SparkSession) -> str:
    """The shared folder this application writes intermediate tables to.

    It is the cluster's ``spark.checkpoint.dir``: a folder every executor can reach, so written
    tables survive the loss of any executor. A folder set with ``setCheckpointDir`` is used when
    the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        current = None
    if current:
        return current
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for table ``name``."""
    safe = _SAFE.sub("_", name)
    return os.path.join(work_dir(spark), "wayfare-tables", f"{safe}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the work folder and return it read back.

    ``partition_by`` names columns whose values become folders, so that later filters on them read only those.

    Reading back cuts the lineage: later jobs start from the written files instead of recomputing
    the plan, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    # folders alone don't say what columns an empty table has
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(path)


def write_csv_report(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV text with one header line and every field quoted; read it back.

    The rows are written in their current order into a single file, as the report is a handful of
    rows meant for people. ``path`` must not exist yet.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(path)
    )
    return (
        df.sparkSession.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )
