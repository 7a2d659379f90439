"""Subscription snapshot jobs: latest status, status transitions and expired credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators.broadcast import broadcast_if_small

c = F.col


def latest_subscription_status(snapshots: DataFrame) -> DataFrame:
    """Per subscription: first and last snapshot day, the status on the last day and the
    number of distinct snapshot days (one aggregation, no window)."""
    return (snapshots.where(c("id").isNotNull())
            .groupBy("id")
            .agg(F.min("base_date").alias("first_seen"), F.max("base_date").alias("last_seen"),
                 F.max_by("status", "base_date").alias("status"),
                 F.count_distinct("base_date").alias("snapshot_days")))


def subscription_status_transitions(snapshots: DataFrame) -> DataFrame:
    """Consecutive snapshot days of a subscription whose (lower-cased) statuses differ.

    A day with several statuses keeps the smallest; NULL differs from any value.
    """
    days = (snapshots.where(c("id").isNotNull())
            .groupBy("id", "base_date").agg(F.min(F.lower("status")).alias("status")))
    w = Window.partitionBy("id").orderBy("base_date")
    days = (days.withColumn("from_date", F.lag("base_date").over(w))
            .withColumn("from_status", F.lag("status").over(w)))
    return (days.where(c("from_date").isNotNull() & ~c("from_status").eqNullSafe(c("status")))
            .select("id", "from_date", c("base_date").alias("to_date"), "from_status",
                    c("status").alias("to_status")))


def expired_credits(transactions: DataFrame, plans: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Expired session credits valued at the plan's price per credit.

    ``transactions`` has ``created_at``, ``transaction_type``, ``value`` (credits),
    ``subscription_id``, ``plan_id`` and ``profile_id``. Only 'expired' rows are kept;
    ``expired_value`` = price / credits × value, NULL without a plan or with zero credits.
    """
    cfg = cfg or ReportConfig()
    p = plans.select(c("id").alias("_plan"), "price", "credits")
    p = broadcast_if_small(p, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    t = transactions.where(c("transaction_type") == "expired")
    out = t.join(p, t.plan_id == p._plan, "left")
    per_credit = F.try_divide(c("price").cast("decimal(28,6)"), c("credits").cast("decimal(20,0)"))
    return out.select("created_at", "profile_id", "subscription_id", "plan_id", c("value").alias("credits_expired"),
                      F.round(per_credit * c("value"), 6).cast("double").alias("expired_value"))
