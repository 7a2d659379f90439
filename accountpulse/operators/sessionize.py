"""Splitting each entity's events into visits separated by inactivity gaps.

A plain ``lag`` over a window partitioned by user puts all of a heavy user's
history in one task. Here the window is partitioned by (user, UTC day), which
bounds a partition by one user's activity in one day; visits that cross
midnight are then stitched with a second window over one summary row per
(user, day), whose size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def split_visits(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``visit``: a per-``key`` visit number, increasing with time.

    A new visit starts at an entity's first event and wherever the gap from the
    previous event exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds`` stays in
    the visit). Events with equal times are ordered by all remaining columns.
    """
    gap_us = gap_seconds * 1_000_000
    others = [x for x in df.columns if x not in (key, ts)]
    d = df.withColumn("_day", F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                           c(ts).cast("timestamp_ntz"))))
    w_day = Window.partitionBy(key, "_day").orderBy(ts, *others)
    prev = F.lag(F.unix_micros(c(ts))).over(w_day)
    starts = F.when(prev.isNull() | ((F.unix_micros(c(ts)) - prev) > gap_us), 1).otherwise(0)
    d = d.withColumn("_start", starts)
    d = d.withColumn("_local_visit", F.sum("_start").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))

    days = d.groupBy(key, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                      F.max("_local_visit").alias("_visits"))
    w_days = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(w_days)
    cont = F.when(prev_last.isNotNull()
                  & ((F.unix_micros(c("_first")) - F.unix_micros(prev_last)) <= gap_us), 1).otherwise(0)
    days = days.withColumn("_continues", cont)
    running = w_days.rowsBetween(Window.unboundedPreceding, 0)
    days = (days.withColumn("_before", F.coalesce(F.sum("_visits").over(running) - c("_visits"), F.lit(0)))
            .withColumn("_merged", F.sum("_continues").over(running))
            .select(key, "_day", "_before", "_merged"))
    out = d.join(days, [key, "_day"])
    return (out.withColumn("visit", (c("_before") + c("_local_visit") - c("_merged")).cast("long"))
            .drop("_day", "_start", "_local_visit", "_before", "_merged"))
