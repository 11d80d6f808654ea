"""Run one job from the command line and write its result.

    python -m wayfare segment_report /data/travel --out /data/reports/segments --format csv
    python -m wayfare segment_report_for_period /data/travel --cutoff 2023-03-01 --min-sessions 10 \
        --as-of 2023-09-01 --out /data/reports/march

The folder of tables holds ``users.parquet``, ``sessions.parquet``, ``flights.parquet`` and
``hotels.parquet``. Intermediate tables go to the session's ``spark.checkpoint.dir``, which must
be a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from wayfare.config import apply_cluster_settings
from wayfare.jobs import customers, segmentation, segments
from wayfare.streaming import jobs as streaming_jobs


def _jobs() -> dict:
    out = {}
    for module in (segmentation, segments, customers, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="wayfare", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder with users, sessions, flights and hotels as Parquet")
    parser.add_argument("--out", help="write the result here (must not exist); print it otherwise")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--cutoff", type=dt.datetime.fromisoformat, help="for segment_report_for_period")
    parser.add_argument("--min-sessions", type=int, help="for segment_report_for_period")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="for segment_report_for_period")
    args = parser.parse_args(argv)

    period = {"cutoff": args.cutoff, "min_sessions": args.min_sessions, "as_of": args.as_of}
    kwargs = {key: value for key, value in period.items() if value is not None}
    if kwargs and args.job != "segment_report_for_period":
        parser.error("--cutoff, --min-sessions and --as-of apply to segment_report_for_period only")

    spark = SparkSession.builder.appName(f"wayfare-{args.job}").getOrCreate()
    apply_cluster_settings(spark)
    result = jobs[args.job](spark, args.tables, **kwargs)
    if args.out is None:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.option("header", True).option("quoteAll", True).csv(args.out)
    else:
        result.write.parquet(args.out)


if __name__ == "__main__":
    main()
