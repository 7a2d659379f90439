"""Streams that are stopped and started again in the same folder, with rows that arrive very late."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accountpulse import jobs
from accountpulse.config import ReportConfig
from accountpulse.plans.quality import profile_table
from accountpulse.sources.schemas import SCHEMAS
from accountpulse.sources.tables import load_tables

EARLY = dt.timedelta(days=200)


@pytest.fixture()
def inbox(spark, data_dir, scratch):
    """A folder whose app and portal actions arrive in two parts; the second has rows synced 200 days before the rest."""
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(scratch, "inbox")

    def deliver(part: int) -> None:
        for name in ("app_actions", "portal_actions"):
            rows = tables[name].where(F.pmod(F.xxhash64("action_id"), F.lit(2)) == part)
            if part and name == "app_actions":
                rows = rows.withColumn("_synced_at", F.col("_synced_at") - F.lit(EARLY))
            rows.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    return tables, folder, deliver


def test_late_and_repeated_actions_are_stored_once(spark, inbox, scratch):
    tables, folder, deliver = inbox
    out = os.path.join(scratch, "out")
    for part in (0, 1, 0):
        deliver(part)
        got = jobs.stream_app_actions_dedup(spark, folder, os.path.join(out, "actions"))
        visitors = jobs.stream_portal_visitors_monthly(spark, folder, os.path.join(out, "visitors"))
    ids = [r["action_id"] for r in got.select("action_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r[0] for r in tables["app_actions"].select("action_id").distinct().collect()}
    zone = ReportConfig().zone
    rows = tables["portal_actions"].select(
        "organization_id", F.date_format(F.from_utc_timestamp("base_date", zone), "yyyy-MM").alias("month"), "email",
        F.coalesce("user_id", "user_pseudo_id").alias("visitor")).collect()
    expected = {}
    for r in rows:
        if "staffdesk" not in (r["email"] or "").lower():
            expected.setdefault((r["organization_id"], r["month"]), set()).add(r["visitor"])
    assert {(r[0], r[1]): r[2] for r in visitors.collect()} == {k: len(v) for k, v in expected.items()}


def test_late_rows_per_source_and_day(spark, data_dir):
    folder, zone = os.path.join(data_dir, "sf0.001"), ReportConfig().zone
    tables, expected = load_tables(spark, folder), {}
    for name, event in (("sessions", "day"), ("app_actions", "base_date")):
        for r in tables[name].select(F.to_date(F.from_utc_timestamp(event, zone)).alias("date"), event, "_synced_at").collect():
            lag = (r["_synced_at"] - r[event]) / dt.timedelta(hours=1)
            rows, late, most = expected.get((name, r["date"]), (0, 0, lag))
            expected[name, r["date"]] = rows + 1, late + (lag > 48), max(most, lag)
    found = {(r["table"], r["local_date"]): r for r in jobs.stream_late_arrival_monitor(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all((found[k]["rows"], found[k]["late_rows"], found[k]["max_lag_hours"]) == (n, late, pytest.approx(most))
               for k, (n, late, most) in expected.items())


def test_most_opened_contents(spark, data_dir):
    folder, zone = os.path.join(data_dir, "sf0.01"), ReportConfig().zone
    opened = load_tables(spark, folder)["app_actions"].where("source = 'content' AND interaction = 'open' AND content_id IS NOT NULL")
    counts = {}
    for r in opened.select(F.date_format(F.from_utc_timestamp("base_date", zone), "yyyy-MM").alias("month"), "content_id").collect():
        counts.setdefault(r["month"], Counter())[r["content_id"]] += 1
    expected = {(month, content, n) for month, of_month in counts.items()
                for content, n in sorted(of_month.items(), key=lambda pair: (-pair[1], pair[0]))[:20]}
    assert {tuple(r) for r in jobs.approx_top_contents(spark, folder).select("month", "content_id", "opens_approx").collect()} == expected


def test_an_empty_table_has_a_quality_row_per_column(spark):
    found = profile_table(spark.createDataFrame([], SCHEMAS["plans"]), "plans").collect()
    assert {r["column"] for r in found} == {f.name for f in SCHEMAS["plans"]} and all(sum(r[2:]) == 0 for r in found)


@pytest.mark.parametrize("query, key", [("contract_attribution", ["row_id", "table"]), ("app_usage_visits", None),
                                        ("content_popularity_monthly", None)])
def test_repeated_ids_count_once(spark, data_dir, query, key):
    folder = os.path.join(data_dir, "odd")
    found = getattr(jobs, query)(spark, folder)
    app = load_tables(spark, folder)["app_actions"]
    if key:
        assert found.count() == found.select(*key).distinct().count()
    elif query == "app_usage_visits":
        assert found.agg(F.sum("actions")).first()[0] == app.where("user_id IS NOT NULL").select("action_id").distinct().count()
    else:
        content = app.where("source = 'content' AND content_id IS NOT NULL AND interaction = 'open'")
        assert found.agg(F.sum("opens")).first()[0] <= content.select("action_id").distinct().count()


def test_a_table_written_again_is_measured_again(spark, scratch):
    from accountpulse.operators.broadcast import is_small

    path = os.path.join(scratch, "table")
    spark.range(10).coalesce(1).write.parquet(path)
    assert is_small(spark.read.parquet(path), max_rows=100)
    spark.range(1000).coalesce(1).write.mode("overwrite").parquet(path)
    assert not is_small(spark.read.parquet(path), max_rows=100)
