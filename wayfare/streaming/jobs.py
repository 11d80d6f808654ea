"""Structured Streaming versions of the cohort, the session features and the segment report.

Session files arrive in a folder; users, flights and hotels are read whole. Each job reads the
sessions as a file stream under the declared schema and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or double-counting sessions.
What a batch changes is merged by key into a stored table (``wayfare.sources.keyed``), cut by customer, so
a batch rewrites the parts of the customers it concerns; merging a replayed batch again changes nothing.

* ``active_users_stream`` keeps per-user counts of distinct sessions in streaming state. A
  repeated delivery is recognised by its ``session_id`` however late it comes (no watermark drops
  late rows), so the state holds every session id seen since the cutoff, spread over the state
  store partitions by ``session_id``.
* ``segment_report_stream`` keeps the per-(user, trip) aggregate of distinct sessions in
  streaming state, next to the session ids. The thresholds move with every user, so after each
  batch the report is recomputed, but from the stored groups rather than the raw sessions.
* ``session_features_stream`` has one output row per session. A new session changes the earlier rows of its
  user, and those of the trips it cancels; features are worked out again for those users only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.config import DEFAULT_CONFIG, SegmentationConfig
from wayfare.functions.columns import ntz
from wayfare.plans import report
from wayfare.plans import sessions as session_plan
from wayfare.plans.cohort import active_users, sessions_since
from wayfare.plans.deliveries import each_once, session_store
from wayfare.plans.users import GROUP_INPUT_COLUMNS, user_trip_groups
from wayfare.sources import schemas
from wayfare.sources.keyed import KeyedTable
from wayfare.sources.sinks import new_table_path, write_table
from wayfare.sources.tables import TravelTables, distinct_sessions, read_table

CONFIG = DEFAULT_CONFIG

#: Into how many parts customers are dealt in the stored results.
PARTS = 64

_FEATURE_TYPES = {
    "session_id": T.StringType(),
    "user_id": T.LongType(),
    "trip_id": T.StringType(),
    "num_sessions": T.LongType(),
    "nights_cleaned": T.IntegerType(),
    "trip_was_cancelled": T.IntegerType(),
    "minutes_in_session": T.DoubleType(),
    "is_weekday_trip": T.IntegerType(),
    "age": T.IntegerType(),
    "travel_distance_km": T.DoubleType(),
    "flight_cost_per_person": T.DoubleType(),
    "has_combined_booking": T.IntegerType(),
    "hotel_cost": T.DoubleType(),
}
SESSION_FEATURES = T.StructType([T.StructField(name, kind) for name, kind in _FEATURE_TYPES.items()])


def _by_customer() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(PARTS))


def user_counts(spark: SparkSession, path: str) -> KeyedTable:
    """The stored session count of every user."""
    return KeyedTable(spark, path, T.StructType.fromDDL("user_id bigint, num_sessions bigint"), "user_id", _by_customer())


def feature_store(spark: SparkSession, path: str) -> KeyedTable:
    """The stored features of the cohort's sessions."""
    return KeyedTable(spark, path, SESSION_FEATURES, "session_id", _by_customer())


def session_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions arriving as Parquet files under ``source``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.SESSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def session_files(folder: str) -> str:
    """Glob of the session files arriving in ``folder``: ``sessions*.parquet``."""
    return os.path.join(folder, "sessions*.parquet")


def _batch_dir(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def _run(changes: DataFrame, mode: str, checkpoint: str, write_batch) -> None:
    """Hand every batch that is available to ``write_batch`` and stop."""
    writer = changes.writeStream.outputMode(mode).foreachBatch(write_batch)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_active_users_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    config: SegmentationConfig = CONFIG,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every session file available under ``source`` and stop; ``output`` is the folder of ``user_counts``."""
    counts = (
        session_stream(spark, source, max_files_per_trigger)
        .where(F.col("session_start") >= ntz(config.cutoff))
        .dropDuplicates(["session_id"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_sessions"))
    )
    _run(counts, "update", checkpoint, lambda batch, _: user_counts(spark, output).merge(batch))


def _with_shared_trips(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """``users``, and all who have a session of one of their trips."""
    trips = sessions.join(users, "user_id", "left_semi").where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    return write_table(users.union(sessions.join(trips, "trip_id", "left_semi").select("user_id")).distinct(), "concerned-users")


def _browsing_cancelled(sessions: DataFrame, config: SegmentationConfig) -> tuple[DataFrame, bool]:
    """Users who cancel without naming a trip, and whether one of them is in the cohort: that marks all sessions without a trip."""
    users = write_table(sessions.where(F.col("trip_id").isNull() & F.col("cancellation")).select("user_id").distinct(), "cancelling-users")
    return users, not active_users(sessions.join(users, "user_id", "left_semi"), config).isEmpty()


def run_session_features_stream(
    spark: SparkSession,
    source: str,
    static_dir: str,
    output: str,
    checkpoint: str,
    config: SegmentationConfig = CONFIG,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream sessions into a store, and update the features that each batch changes; ``output`` is the folder of ``feature_store``."""
    users, flights, hotels = (read_table(spark, static_dir, name) for name in ("users", "flights", "hotels"))

    def write_batch(batch: DataFrame, _: int) -> None:
        stored, features = session_store(spark, os.path.join(checkpoint, "sessions")), feature_store(spark, output)
        batch = write_table(distinct_sessions(sessions_since(batch, config)).where(F.col("user_id").isNotNull()), "arrived-sessions")
        stored.merge(batch)
        sessions = each_once(stored.read())
        # rows that may change, and all users whose place in the cohort decides about their trips
        changing = _with_shared_trips(sessions, batch.select("user_id").distinct())
        deciding = _with_shared_trips(sessions, changing)
        cancelling, marked = _browsing_cancelled(sessions, config)
        written = features.read().where(F.col("trip_id").isNull()).select("trip_was_cancelled").first()
        if written is None or bool(written[0]) == marked:
            sessions = sessions.join(deciding.union(cancelling).distinct(), "user_id", "left_semi")
        else:
            changing = sessions.select("user_id").distinct()
        found = session_plan.session_features(TravelTables(users, sessions, flights, hotels), config, repeated=False)
        features.merge(found.join(changing, "user_id", "left_semi").select(*SESSION_FEATURES.names))

    _run(session_stream(spark, source, max_files_per_trigger), "append", os.path.join(checkpoint, "progress"), write_batch)


def run_segment_report_stream(
    spark: SparkSession,
    source: str,
    static_dir: str,
    output: str,
    checkpoint: str,
    config: SegmentationConfig = CONFIG,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the (user, trip) groups in streaming state and write the report after each batch.

    The groups are additive (counts, sums, maxima over distinct sessions), so a batch only
    updates the state of the keys it touches; the raw sessions are never re-read. The report
    itself depends on cohort-wide percentiles, so it is recomputed from the current groups, a
    table of one row per (user, trip) and one browsing row per user, far smaller than the sessions.
    """
    users = read_table(spark, static_dir, "users")
    flights = read_table(spark, static_dir, "flights")
    hotels = read_table(spark, static_dir, "hotels")
    groups = user_trip_groups(
        session_stream(spark, source, max_files_per_trigger)
        .where(F.col("session_start") >= ntz(config.cutoff))
        .select(*GROUP_INPUT_COLUMNS)
        .dropDuplicates(["session_id"])
    )
    # a user's browsing has no trip, so it has the user alone as its key
    groups = groups.withColumn("group", F.concat_ws(":", "user_id", "trip_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = KeyedTable(spark, os.path.join(checkpoint, "groups"), groups.schema, "group", _by_customer())
        stored.merge(batch)
        tables = TravelTables(users, None, flights, hotels)
        current = report.segment_report(tables, config, groups=stored.read().drop("group"))
        current.write.mode("overwrite").parquet(_batch_dir(output, batch_id))

    _run(groups, "update", os.path.join(checkpoint, "progress"), write_batch)


def read_current(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The result of the highest batch written under ``output`` (empty before the first batch).

    The batch folders read as one table partitioned by ``batch``; the filter on the highest batch
    prunes every other folder.
    """
    try:
        written = spark.read.parquet(output)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    last = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == F.lit(last)).drop("batch")


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_table_path(spark, name)
    return os.path.join(root, "result"), os.path.join(root, "checkpoint")


def active_users_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active cohort kept current as the session files of ``base_dir`` stream in."""
    output, checkpoint = _stream_paths(spark, "active_users_stream")
    run_active_users_stream(spark, session_files(base_dir), output, checkpoint)
    return user_counts(spark, output).read().where(F.col("num_sessions") > CONFIG.min_sessions)


def session_features_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session features, of which each batch of arriving session files updates those that it changes."""
    output, checkpoint = _stream_paths(spark, "session_features_stream")
    run_session_features_stream(spark, session_files(base_dir), base_dir, output, checkpoint)
    return feature_store(spark, output).read()


def segment_report_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment report refreshed after each batch of arriving session files."""
    output, checkpoint = _stream_paths(spark, "segment_report_stream")
    run_segment_report_stream(spark, session_files(base_dir), base_dir, output, checkpoint)
    return report.segment_report_rows(read_current(spark, output, schemas.REPORT).drop("recommended_action"))
