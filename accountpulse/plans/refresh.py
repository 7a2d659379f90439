"""Monthly account figures kept as a stored table that late and corrected rows bring up to date."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import local_date, month_label
from ..sources.incremental import PART, current_versions, merge_parts, read_parts, read_progress, write_parts, write_progress
from .attribution import attribute_companies
from .coverage import GROUP
from .sessions import session_revenue

c = F.col
SESSION_COLUMNS = ("event_id", "day", "status", "b2_type", "session_type", "company_id", "contract_id", "price", "charge_value",
                   "b2b_paid_value", "_synced_at")
FIRST_RUN = dt.date(2026, 7, 1)


def run_days(first: dt.date, as_of: dt.date) -> list[dt.date]:
    """``first``, the first day of every later month before ``as_of``, and ``as_of``."""
    days, month = {first, as_of}, first
    while (month := (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)) < as_of:
        days.add(month)
    return sorted(d for d in days if d <= as_of)


def account_activity_refresh(tables, target: str, cfg: ReportConfig | None = None, first_run: dt.date = FIRST_RUN,
                             after_run: Callable[[int], None] | None = None) -> DataFrame:
    """Paid sessions, their revenue and active app users per month and company, after all runs up to ``as_of``.

    A run takes in the rows synced since the last one. ``target`` holds, split by month, each
    session's latest row, the distinct app users of each contract, and the figures. A run
    rewrites the months its rows are dated in and those that a corrected session leaves, and
    marks their figures with its date in ``written``. Its marker is written last: a run that
    stopped before it is done again and replaces its own files, so nothing counts twice, and
    finished runs are never repeated.
    """
    cfg = cfg or ReportConfig()
    spark = tables.spark
    progress = read_progress(spark, target)
    done, last = progress if progress else (0, None)
    versions = {name: {} for name in ("sessions", "users", "figures")}
    for place, number in current_versions(spark, target).items():
        name, month = place.split("/")
        versions[name][month] = number

    month_of = {time: month_label(local_date(time, cfg.zone)) for time in ("day", "base_date")}
    sessions = tables["sessions"].select(*SESSION_COLUMNS)
    users = tables["app_actions"].select(month_of["base_date"].alias("month"), "contract_id", "user_id", "_synced_at")
    users = users.withColumn("key", F.to_json(F.struct("month", "contract_id", "user_id")))
    figures = None
    for number, day in enumerate(run_days(first_run, cfg.as_of), 1):
        if number <= done:
            continue
        until = cfg.local_midnight_utc(day)
        new = c("_synced_at") < F.lit(until)
        if last:
            new &= c("_synced_at") >= F.lit(last)
        # Rows of one user, month and contract are alike, so they are reduced before they are merged.
        new_users = users.where(new).groupBy("month", "contract_id", "user_id", "key").agg(F.max("_synced_at").alias("_synced_at"))
        at = {name: os.path.join(target, name) for name in versions}
        reached, versions["sessions"] = merge_parts(spark, sessions.where(new), at["sessions"], "event_id", number, versions["sessions"],
                                                    part=month_of["day"])
        active, versions["users"] = merge_parts(spark, new_users, at["users"], "key", number, versions["users"], part=c("month"), moving=False)
        months = sorted({*reached, *active})
        figures = _figures(read_parts(spark, at["sessions"], sessions.schema, versions["sessions"], months),
                           read_parts(spark, at["users"], new_users.schema, versions["users"], months), tables, cfg, day)
        versions["figures"] = write_parts(spark, figures.withColumn(PART, c("month")), figures.schema, at["figures"], number,
                                          versions["figures"], months)
        last = until
        write_progress(spark, target, number, until, {f"{name}/{month}": n for name, own in versions.items() for month, n in own.items()})
        if after_run:
            after_run(number)
    schema = figures.schema if figures is not None else _figures(sessions, users, tables, cfg, cfg.as_of).schema
    return read_parts(spark, os.path.join(target, "figures"), schema, versions["figures"])


def _figures(sessions: DataFrame, users: DataFrame, tables, cfg: ReportConfig, written: dt.date) -> DataFrame:
    """The figures of all months in the given latest session rows and distinct users."""
    counted = sessions.where((c("status") == "paid") & (c("b2_type") == "B2B")).select(
        month_label(local_date("day", cfg.zone)).alias("month"), "contract_id", c("company_id").try_cast("long").alias("company_ref"),
        F.coalesce(session_revenue(cfg), F.lit(0)).cast("decimal(28,6)").alias("revenue"), F.lit(1).alias("session"))
    active = users.where("user_id IS NOT NULL").select("month", "contract_id", "user_id")
    rows = attribute_companies(counted.unionByName(active, allowMissingColumns=True), tables, cfg)
    return rows.groupBy(*GROUP).agg(
        F.count("session").alias("paid_sessions"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("user_id").alias("active_users")).withColumn("written", F.lit(written))
