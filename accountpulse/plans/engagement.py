"""Who is reached through which channel, and which access codes are ever used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import before_local_today, local_date, month_label
from ..operators.broadcast import broadcast_if_small
from ..sources.schemas import APP_SOURCES
from .attribution import attribute_companies, attributed_ledger
from .coverage import GROUP
from .finance import latest_paid_sessions
from .ledger import ANSWER_PATHS, CODE_PATH, SESSION_PATH, SNAPSHOT_PATH, session_users
from .measures import chatted, mood_entry, paid, played

c = F.col


def channels(cfg: ReportConfig) -> dict:
    """Whether a ledger row engages its user through each channel."""
    return {
        "session": paid(cfg),
        "mood": mood_entry(),
        "content": played(),
        "journey": c("journey_started"),
        "chat": chatted(),
        "rating": c("path") == "rating",
        "form": c("path").isin("typeform", "wellbeing"),
    }


def engagement_channels_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Engaged corporate users per month, company and channel, and how many only that channel reaches.

    Each user and month is reduced to one bit for each channel. The channels' users, their
    overlap and their union ('any') all come from these masks, so the facts are read once.
    """
    cfg = cfg or ReportConfig()
    tests = channels(cfg)
    rows = attributed_ledger(tables, cfg, paths=[SESSION_PATH, *APP_SOURCES, *ANSWER_PATHS], with_journey=True)
    bits = [F.when(test, F.lit(1 << i)).otherwise(0) for i, test in enumerate(tests.values())]
    mask = sum(bits[1:], bits[0])
    users = (rows.where(c("corp") & c("user_id").isNotNull()).select(month_label("date").alias("month"), "company_id", "company_name",
                                                                     "user_id", mask.alias("mask")).where("mask > 0")
             .groupBy(*GROUP, "user_id").agg(F.bit_or("mask").alias("mask")))
    clients = tables["profiles"].select(c("_id").alias("user_id"))
    clients = broadcast_if_small(clients, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    reached = F.array_compact(F.array(F.lit("any"), *(F.when(F.getbit("mask", F.lit(i)) == 1, name) for i, name in enumerate(tests))))
    return (users.join(clients, "user_id", "left_semi")
            .select(*GROUP, F.explode(reached).alias("channel"), (F.bit_count("mask") == 1).alias("only"))
            .groupBy(*GROUP, "channel").agg(F.count("*").alias("users"), F.count_if("only").alias("only_users")))


def first_uses(tables, cfg: ReportConfig) -> DataFrame:
    """(validation_code, first_use): local date of each code's first session or app action, in all history."""
    sessions = tables["sessions"].select(c("subscription_validationCode").alias("validation_code"), c("day").alias("ts"))
    actions = tables["app_actions"].select("validation_code", c("base_date").alias("ts"))
    return (sessions.unionByName(actions).where("validation_code IS NOT NULL")
            .groupBy("validation_code").agg(local_date(F.min("ts"), cfg.zone).alias("first_use")))


def access_code_activation_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Eligible access codes per month and company, those of standard contracts, and the share that
    anyone had used by the end of the month.

    A code counts as used from its first session or app action on, however long ago and at
    whatever company. Rows are reduced to distinct codes before they meet the index of first uses.
    """
    cfg = cfg or ReportConfig()
    rows = attributed_ledger(tables, cfg, paths=[SESSION_PATH, *APP_SOURCES, SNAPSHOT_PATH, CODE_PATH])
    codes = (rows.withColumn("month", month_label("date")).groupBy(*GROUP, "validation_code")
             .agg(F.max("eligible").alias("eligible"), F.max("standard").alias("standard"), F.max(F.last_day("date")).alias("month_end")))
    used = c("eligible") & (c("first_use") <= c("month_end"))
    known = c("validation_code").isNotNull()
    counts = (codes.join(first_uses(tables, cfg), "validation_code", "left").groupBy(*GROUP)
              .agg(F.count_if(known & c("eligible")).alias("eligible_codes"), F.count_if(known & c("standard")).alias("standard_codes"),
                   F.count_if(used).alias("activated_codes")))
    return counts.withColumn("activation_rate", F.try_divide("activated_codes", "eligible_codes"))


def wellbeing_change_after_sessions(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """How employees' wellbeing scores changed from before their first paid session to after it, per company.

    A user belongs to the company of the first session. Compared are the last answer before
    it and the last of all later ones; answers given at the same time count as their mean.
    """
    cfg = cfg or ReportConfig()
    paid_sessions = latest_paid_sessions(tables, cfg, "profileId")
    first = F.min(F.struct("day", "event_id", "contract_id", "company_ref")).alias("first")
    starts = (session_users(paid_sessions, tables["session_taxonomy"], cfg).where("user_id IS NOT NULL")
              .groupBy("user_id").agg(first).select("user_id", "first.*"))
    starts = attribute_companies(starts, tables, cfg).select("user_id", "company_id", "company_name", c("day").alias("start"))
    answers = (tables["platform_events"]
               .where((c("event_type") == "wellbeing") & c("profile_id").isNotNull() & c("score").isNotNull() & before_local_today("day", cfg))
               .groupBy(c("profile_id").alias("user_id"), "day").agg(F.avg("score").alias("score")))
    last = {name: F.max_by(F.when(test, c("score")), F.when(test, c("day"))).alias(name)
            for name, test in (("before", c("day") < c("start")), ("after", c("day") > c("start")))}
    users = starts.join(answers, "user_id", "left").groupBy("user_id", "company_id", "company_name").agg(*last.values())
    measured = c("before").isNotNull() & c("after").isNotNull()
    return (users.groupBy("company_id", "company_name")
            .agg(F.count("*").alias("users"), F.count_if(measured).alias("measured"),
                 *(F.avg(F.when(measured, c(name))).alias(f"mean_{name}") for name in last),
                 F.count_if(c("after") > c("before")).alias("improved"))
            .select("company_id", "company_name", "users", "measured", "mean_before", "mean_after",
                    (c("mean_after") - c("mean_before")).alias("change"), "improved"))
