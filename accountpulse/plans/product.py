"""Product-usage jobs over app actions and sessions: journeys, content popularity,
professional chat load, visits, user retention and fast approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import local_date, month_label
from ..operators.latest import latest_per_id
from ..operators.sessionize import split_visits
from .attribution import attribute_companies
from .ledger import journey_start_keys

c = F.col


def journey_starts(app: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Every distinct (local date, user, action) of app actions with whether a journey-start
    action has the same local date, user and action id."""
    cfg = cfg or ReportConfig()
    keys = journey_start_keys(app, cfg).withColumnRenamed("date", "local_date").withColumn("started", F.lit(True))
    rows = (app.where(c("user_id").isNotNull() & c("action_id").isNotNull())
            .select(local_date("base_date", cfg.zone).alias("local_date"), "user_id", "action_id").distinct())
    return (rows.join(keys, ["local_date", "user_id", "action_id"], "left")
            .select("local_date", "user_id", "action_id", F.coalesce("started", F.lit(False)).alias("started")))


def content_popularity_monthly(app: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Per local month and content: opens, distinct openers, completions and completion share
    (each action counted once)."""
    cfg = cfg or ReportConfig()
    rows = (app.where((c("source") == "content") & c("content_id").isNotNull())
            .transform(latest_per_id, "action_id", ["base_date", "content_id", "user_id", "interaction"])
            .withColumn("month", month_label(local_date("base_date", cfg.zone))))
    is_open = c("interaction") == "open"
    out = (rows.groupBy("month", "content_id")
           .agg(F.count(F.when(is_open, 1)).alias("opens"),
                F.count_distinct(F.when(is_open, c("user_id"))).alias("openers"),
                F.count(F.when(c("interaction") == "complete", 1)).alias("completes")))
    return out.withColumn("completion_share",
                          F.when(c("opens") > 0, c("completes").cast("double") / c("opens")))


def professional_chat_load(app: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Per professional and local month: distinct users who opened a chat with them, and chats."""
    cfg = cfg or ReportConfig()
    chats = app.where((c("source") == "chat") & (c("subscope") == "talk") & (c("items") == "professional")
                      & (c("interaction") == "open") & c("professional_id").isNotNull())
    return (chats.select("professional_id", month_label(local_date("base_date", cfg.zone)).alias("month"),
                         "user_id", "action_id")
            .groupBy("professional_id", "month")
            .agg(F.count_distinct("user_id").alias("users"), F.count_distinct("action_id").alias("chats")))


def app_usage_visits(app: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's app actions grouped into visits split by more than ``gap_minutes`` of inactivity."""
    rows = (latest_per_id(app.where(c("user_id").isNotNull()), "action_id", ["base_date", "user_id", "source"])
            .withColumnRenamed("base_date", "ts"))
    visits = split_visits(rows, "user_id", "ts", gap_minutes * 60)
    return (visits.groupBy("user_id", "visit")
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
                 F.count(F.lit(1)).alias("actions"), F.count_distinct("source").alias("sources"))
            .drop("visit"))


def user_retention_cohorts(app: DataFrame, sessions: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Of the users first active in a month, how many are active k months later.

    Activity is an app action with a user or a paid session with a profile. Rows are
    first reduced to distinct (user, month) pairs, so a heavy user contributes one
    row per active month to every later step.
    """
    cfg = cfg or ReportConfig()
    a = app.where(c("user_id").isNotNull()).select(
        "user_id", F.trunc(local_date("base_date", cfg.zone), "month").alias("month"))
    s = sessions.where((c("status") == "paid") & c("profileId").isNotNull()).select(
        c("profileId").alias("user_id"), F.trunc(local_date("day", cfg.zone), "month").alias("month"))
    active = a.unionByName(s).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_k = (active.join(cohorts, "user_id")
            .withColumn("k", F.months_between("month", "cohort").cast("int"))
            .groupBy("cohort", "k").agg(F.count(F.lit(1)).alias("active_users")))
    return by_k.join(sizes, "cohort").select("cohort", "k", "cohort_size", "active_users")


def approx_engaged_users_monthly(tables, cfg: ReportConfig | None = None, precision: int = 12) -> DataFrame:
    """Approximate distinct app users per local month and kept company, for fast dashboards.

    HyperLogLog sketches of up to 2^``precision`` bytes (12: a standard error of 1.6 %) grow with
    their users, so the many small companies need a few bytes each.
    """
    cfg = cfg or ReportConfig()
    app = tables["app_actions"].select(month_label(local_date("base_date", cfg.zone)).alias("month"),
                                       "user_id", "contract_id")
    rows = attribute_companies(app, tables, cfg, ref_col=None)
    user = F.when(c("user_id").isNotNull(), F.xxhash64("user_id"))
    return rows.groupBy("month", "company_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, precision)).alias("users_approx"))


def approx_top_contents(app: DataFrame, cfg: ReportConfig | None = None, k: int = 20) -> DataFrame:
    """The ``k`` most opened contents per local month.

    Opens are counted per (month, content) with a partial aggregation before the
    shuffle, and only the ``k`` best per month survive each task (window group limit),
    so the counts are exact and the per-month sort is bounded by ``k``.
    """
    cfg = cfg or ReportConfig()
    opens = (app.where((c("source") == "content") & (c("interaction") == "open") & c("content_id").isNotNull())
             .select(month_label(local_date("base_date", cfg.zone)).alias("month"), "content_id")
             .groupBy("month", "content_id").agg(F.count(F.lit(1)).alias("opens_approx")))
    w = Window.partitionBy("month").orderBy(F.desc("opens_approx"), "content_id")
    return (opens.withColumn("_rank", F.row_number().over(w)).where(c("_rank") <= k).drop("_rank"))
