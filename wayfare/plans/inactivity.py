"""How likely customers are to stay away, learnt from what earlier customers did after a day in the past.

The model is fitted on customers as they were one span before the scoring date, when it is known who came back
since. So nothing after the scoring date has a part in it. Spark counts customers by a few levels of each feature;
the regression sees those counts, whose number does not grow with the customers and which come out the same
however rows are ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import ntz

DAY = 86_400
FEATURES = ("rate", "recent_rate", "silence")
#: Levels per unit of a feature. Features are logarithms, so 4 levels double a value.
LEVELS = 4


def _level(x: Column) -> Column:
    return F.round(x * LEVELS) / LEVELS


def activity(sessions: DataFrame, at: dt.datetime, since: dt.datetime | None, span_days: int) -> DataFrame:
    """(user_id, features) of users with sessions from ``since`` to before ``at``; only sessions before ``at`` are read.

    ``rate``: sessions for each day since the first; ``recent_rate``: the same within the last span; ``silence``: the
    days since the last session, compared with the days between sessions. All are logarithms at a few levels.
    """
    start = F.col("session_start")
    known = sessions.where(F.col("user_id").isNotNull() & (start < ntz(at))).select("session_id", "user_id", "session_start").distinct()
    days = lambda t: F.timestamp_diff("SECOND", t, ntz(at)) / DAY
    seen = known.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.count_if(start >= ntz(at - dt.timedelta(span_days))).alias("recent"),
        F.min("session_start").alias("first"),
        F.max("session_start").alias("last"),
    )
    seen = seen if since is None else seen.where(F.col("last") >= ntz(since))
    # a month is added to the time, so that one session yesterday doesn't mean one every day
    rate = F.col("n") / (days(F.col("first")) + 30)
    recent = (F.col("recent") + 0.5) / (F.least(days(F.col("first")), F.lit(span_days)) + 30)
    return seen.select(
        "user_id",
        _level(F.log2(rate)).alias("rate"),
        _level(F.log2(recent)).alias("recent_rate"),
        _level(F.log2(1 + days(F.col("last")) * rate)).alias("silence"),
    )


def inactivity_risk(sessions: DataFrame, at: dt.datetime, since: dt.datetime, span_days: int = 90) -> DataFrame:
    """(user_id, inactivity_risk): the chance that a user seen from ``since`` to before ``at`` starts no session in the span after it."""
    before = at - dt.timedelta(span_days)
    came = sessions.where((F.col("session_start") >= ntz(before)) & (F.col("session_start") < ntz(at))).select("user_id").distinct()
    past = activity(sessions, before, None, span_days).join(came.withColumn("came", F.lit(True)), "user_id", "left")
    counts = past.groupBy(*FEATURES, F.col("came").isNull().cast("double").alias("away")).agg(F.count("*").cast("double").alias("users"))
    # one made-up user of each kind, so that there is something to learn from when there is no past
    made_up = F.inline(F.array(*(F.struct(*(F.lit(0.0).alias(f) for f in FEATURES), F.lit(away).alias("away"), F.lit(1.0).alias("users")) for away in (0.0, 1.0))))
    counts = counts.unionByName(sessions.sparkSession.range(1).select(made_up))
    counts = counts.coalesce(1).sortWithinPartitions(*FEATURES, "away")
    model = LogisticRegression(labelCol="away", weightCol="users", regParam=1e-3).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counts))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        odds = odds + float(weight) * F.col(name)
    return activity(sessions, at, since, span_days).select("user_id", (1 / (1 + F.exp(-odds))).alias("inactivity_risk"))
