"""Runs of missing hours in hourly series.

The series of each zone is first reduced to its distinct full hours (a
map-side aggregation, so repeats and revisions collapse before any shuffle).
Two virtual anchors, one hour before the first and one hour after the last
covered hour, close the series; a window ``lag`` then compares each hour with
the previous one, and every step larger than one hour is a gap.  The work per
zone is bounded by the number of hours in its span, however many copies of
each hour were landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


HOUR = "INTERVAL 1 HOUR"


def _full_hour(ts: str) -> str:
    """SQL: the wall-clock time cut to its hour, in no time zone."""
    return f"({ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts})))"


def missing_hour_runs(df: DataFrame, key: str = "zone_id", ts: str = "ts") -> DataFrame:
    """One row per maximal run of missing full hours within each key's covered period.

    Output: ``key``, ``gap_start``, ``gap_end`` (first and last missing hour)
    and ``missing_hours``.  Null times are ignored.  ``ts`` is a wall-clock
    time (TIMESTAMP_NTZ); the session's time zone plays no part.
    """
    times = df.where(F.col(ts).isNotNull()).select(key, F.col(ts).cast("timestamp_ntz").alias("ts")).distinct()
    bounds = times.groupBy(key).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = f"CASE WHEN {_full_hour('first')} = first THEN first - {HOUR} ELSE {_full_hour('first')} END"
    anchors = bounds.select(key, F.explode(F.expr(f"array({before}, {_full_hour('last')} + {HOUR})")).alias("ts"))
    points = times.where(F.expr(f"{_full_hour('ts')} = ts")).unionByName(anchors).distinct()
    steps = points.withColumn("__prev", F.lag("ts").over(Window.partitionBy(key).orderBy("ts")))
    missing = F.expr("extract(DAY FROM ts - __prev) * 24L + extract(HOUR FROM ts - __prev) - 1")
    gaps = steps.where(F.col("__prev").isNotNull()).withColumn("missing_hours", missing.cast("bigint")).where("missing_hours > 0")
    return gaps.select(
        key, F.expr(f"__prev + {HOUR}").alias("gap_start"), F.expr(f"ts - {HOUR}").alias("gap_end"), "missing_hours"
    )
