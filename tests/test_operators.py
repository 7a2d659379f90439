"""Operators checked against brute-force versions, restarts and plan shape.

Ids, users and amounts are made up for the tests.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from accountpulse import jobs
from accountpulse.config import ReportConfig
from accountpulse.operators.sessionize import split_visits
from accountpulse.plans import measures as M
from accountpulse.plans import product
from accountpulse.sources import incremental
from accountpulse.sources.schemas import SCHEMAS
from accountpulse.sources.tables import Tables, load_tables

UTC = dt.timezone.utc


def brute_visits(rows, gap_s):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.append((u, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((u, start, prev, n))
    return sorted(out)


def test_split_visits_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 3, 1, 22, 0, tzinfo=UTC)
    rows = []
    for u in ["a", "b", "c"]:
        t = base
        for _ in range(120):
            t = t + dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90, 600]))
            rows.append((u, t))
    rows.append(("a", rows[0][1]))  # two actions at the same instant
    df = spark.createDataFrame([(u, f"x{i}", t) for i, (u, t) in enumerate(rows)], "u string, a string, ts timestamp")
    v = split_visits(df, "u", "ts", 30 * 60)
    got = sorted((r["u"], r["s"].astimezone(UTC), r["e"].astimezone(UTC), r["n"]) for r in
                 v.groupBy("u", "visit").agg(F.min("ts").alias("s"), F.max("ts").alias("e"),
                                             F.count(F.lit(1)).alias("n")).collect())
    assert got == brute_visits(rows, 30 * 60)


def _sessions_source(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))["sessions"]


def test_upsert_rewrites_only_reached_partitions_and_follows_moved_keys(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType

    schema = StructType([StructField("event_id", StringType()), StructField("day", TimestampType()),
                         StructField("status", StringType()), StructField("_synced_at", TimestampType())])

    def t(*a):
        return dt.datetime(*a, tzinfo=dt.timezone.utc)

    rows = [
        ("e1", t(2024, 1, 10), "scheduled", t(2024, 1, 1)),
        ("e2", t(2024, 2, 10), "scheduled", t(2024, 1, 1)),
        ("e3", t(2024, 3, 10), "scheduled", t(2024, 1, 1)),
        # later syncs: e1 is moved to March, e3 is paid, e4 is new in March
        ("e1", t(2024, 3, 12), "paid", t(2024, 2, 1)),
        ("e3", t(2024, 3, 10), "paid", t(2024, 2, 1)),
        ("e4", t(2024, 3, 20), "paid", t(2024, 2, 1)),
        # a stale repeat of e2 is ignored
        ("e2", t(2024, 2, 10), "canceled", t(2023, 12, 1)),
    ]
    src = spark.createDataFrame(rows, schema)
    target = os.path.join(scratch, "moves")
    month = F.date_format("day", "yyyy-MM")
    bounds = [t(2024, 1, 1), t(2024, 2, 1)]
    out = incremental.upsert_by_key(spark, src, target, "event_id", bounds, part=month)
    got = sorted((r["event_id"], r["status"], r["day"].month) for r in out.collect())
    assert got == [("e1", "paid", 3), ("e2", "scheduled", 2), ("e3", "paid", 3), ("e4", "paid", 3)]
    # The second batch rewrote January (e1 left it) and March, never February.
    assert incremental.current_versions(spark, target) == {"2024-02": 1, "2024-03": 2}
    assert not os.path.exists(os.path.join(target, "v=2", "_part=2024-02"))


def test_append_restart_keeps_first_arrival(spark, data_dir, scratch):
    app = load_tables(spark, os.path.join(data_dir, "sf0.001"))["app_actions"]
    bounds = incremental.sync_bounds(app, 4)

    class Stop(Exception):
        pass

    def crash(n):
        if n == 1:
            raise Stop

    target = os.path.join(scratch, "append")
    with pytest.raises(Stop):
        incremental.append_new_keys(spark, app, target, "action_id", bounds, after_batch=crash)
    out = incremental.append_new_keys(spark, app, target, "action_id", bounds)
    assert out.count() == out.select("action_id").distinct().count()
    assert out.count() == app.where(F.col("action_id").isNotNull()).select("action_id").distinct().count()


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_approximate_quantiles_are_within_one_percent(spark, data_dir, extract):
    folder = os.path.join(data_dir, extract)
    approx = {r["month"]: r for r in jobs.approx_session_price_quantiles(spark, folder).collect()}
    cfg = ReportConfig()
    s = load_tables(spark, folder)["sessions"]
    rows = (s.where((F.col("status") == "paid") & F.col("event_id").isNotNull() & F.col("price").isNotNull()
                    & (F.col("day") < F.lit(cfg.today_start_utc)))
            .select("event_id", F.date_format(F.from_utc_timestamp("day", cfg.zone), "yyyy-MM").alias("month"),
                    F.col("price").cast("double").alias("price"), "_synced_at").toPandas())
    # Brute force: each event once, with its latest-synced row.
    exact = rows.sort_values("_synced_at").groupby("event_id").tail(1)
    assert sum(r["n"] for r in approx.values()) == rows["event_id"].nunique()
    for month, g in exact.groupby("month"):
        prices = sorted(g["price"])
        n = len(prices)
        r = approx[month]
        assert r["n"] == n
        for q, key in ((0.5, "p50"), (0.9, "p90")):
            rank_lo = sum(p < r[key] for p in prices)
            rank_hi = sum(p <= r[key] for p in prices)
            target = q * n
            assert rank_lo - 0.01 * n - 1 <= target <= rank_hi + 0.01 * n + 1


def test_approximate_users_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = load_tables(spark, folder)
    approx = product.approx_engaged_users_monthly(t).toPandas()
    from accountpulse.functions.timefns import local_date, month_label
    from accountpulse.plans.attribution import attribute_companies
    app = t["app_actions"].select(month_label(local_date("base_date", "America/Sao_Paulo")).alias("month"),
                                  "user_id", "contract_id")
    exact = (attribute_companies(app, t, ReportConfig(), ref_col=None).groupBy("month", "company_id")
             .agg(F.count_distinct("user_id").alias("exact")).toPandas())
    m = approx.merge(exact, on=["month", "company_id"])
    assert len(m) == len(approx) == len(exact)
    ok = ((m["users_approx"] - m["exact"]).abs() <= 0.05 * m["exact"]) & ~((m["exact"] > 0) & (m["users_approx"] == 0))
    assert ok.mean() >= 0.95


def _report_dict(df):
    return {(r["core_metrics_base_month"], r["company_id"]): r.asDict() for r in df.collect()}


def test_report_ignores_repeated_input_rows(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    doubled = Tables(spark, None, {n: t[n].unionByName(t[n]) if n not in ("company", "contracts", "plans", "profiles")
                                   else t[n] for n in SCHEMAS})
    assert _report_dict(M.monthly_account_report(t)) == _report_dict(M.monthly_account_report(doubled))


def test_report_identities(spark, data_dir):
    rows = M.monthly_account_report(load_tables(spark, os.path.join(data_dir, "sf0.01"))).collect()
    assert rows
    for r in rows:
        assert r["core_metrics_gross_revenue_b2b"] == pytest.approx(
            r["core_metrics_gmv_b2b_variable"] + r["core_metrics_gmv_b2b_fixed"])
        assert r["clients_qty_b2b_session_users"] <= r["clients_qty_b2b_engaged_users"] <= r["clients_qty_b2b_users"]
        assert r["clients_qty_b2b_content_users"] <= r["clients_qty_b2b_engaged_users"]
        assert (r["validation_code_qty_b2b_eligible_users_corporate_standard"]
                <= r["validation_code_qty_b2b_eligible"])


def test_report_plan_is_jvm_only_with_pushed_time_bounds(spark, data_dir):
    df = M.monthly_account_report(load_tables(spark, os.path.join(data_dir, "sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(day," in formatted and "GreaterThanOrEqual(base_date," in formatted


def test_report_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = _report_dict(M.monthly_account_report(load_tables(spark, folder)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = _report_dict(M.monthly_account_report(load_tables(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_quality_report_matches_pandas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rep = {(r["table"], r["column"]): r for r in jobs.data_quality_report(spark, folder).collect()}
    pdf = pd.read_parquet(os.path.join(folder, "plans.parquet"))
    for col in pdf.columns:
        r = rep[("plans", col)]
        assert r["rows"] == len(pdf)
        assert r["nulls"] == int(pdf[col].isna().sum())
        assert r["distinct_values"] == pdf[col].dropna().astype(str).nunique()
    assert rep[("plans", "id")]["dup_keys"] == len(pdf) - pdf["id"].nunique()


def test_quality_report_is_written_and_fails_on_unfilled_identifiers(spark, scratch):
    from accountpulse.plans.quality import data_quality_report, write_quality_report
    from accountpulse.sources.schemas import SCHEMAS

    def tables(company_rows):
        out = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
        out["company"] = spark.createDataFrame(company_rows, SCHEMAS["company"])
        return out

    good = write_quality_report(data_quality_report(tables([(1, "A"), (2, "B"), (2, "B")])),
                                os.path.join(scratch, "good"))
    row = good.where("`table` = 'company' AND `column` = 'id'").collect()[0]
    assert (row["rows"], row["nulls"], row["distinct_values"], row["dup_rows"], row["dup_keys"]) == (3, 0, 2, 1, 1)

    bad_path = os.path.join(scratch, "bad")
    with pytest.raises(ValueError, match="company"):
        write_quality_report(data_quality_report(tables([(1, "A"), (None, "B")])), bad_path)
    assert spark.read.parquet(bad_path).count() > 0


def test_quality_profile_counts_rows_in_pieces_of_bounded_size(spark):
    from accountpulse.plans.quality import profile_table

    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string").coalesce(1)
    found = profile_table(df, "t")
    assert sorted(tuple(r) for r in found.collect()) == [("t", "id", 3, 0, 2, 1, 1), ("t", "name", 3, 1, 1, 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Read from below: rows are spread before each becomes one record per column.
    assert plan.index("RepartitionByExpression") > plan.index("Generate inline")


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from accountpulse.operators.broadcast import is_small

    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "id long, name string")
    assert is_small(df, max_rows=50, max_bytes=10_000)
    assert not is_small(df, max_rows=49, max_bytes=10_000)
    # 50 rows of 8 + (100 + 8) bytes: 5,800 bytes of values
    assert not is_small(df, max_rows=50, max_bytes=5_000)


def test_broadcast_decision_is_reused_for_same_files_only(spark, scratch):
    from accountpulse.operators import broadcast as B

    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    spark.range(10).write.parquet(first)
    spark.range(1000).write.parquet(second)
    assert B.is_small(spark.read.parquet(first), max_rows=100)
    # A new DataFrame over the same files reuses the decision; new files are checked again.
    key = B._data_key(spark.read.parquet(first))
    assert any(k[:2] == key for k in B._checked)
    assert not B.is_small(spark.read.parquet(second), max_rows=100)
    assert B.is_small(spark.read.parquet(first).where("id < 5"), max_rows=100)


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_report_is_the_same_with_and_without_broadcast_dimensions(spark, data_dir, extract):
    tables = load_tables(spark, os.path.join(data_dir, extract))
    broadcast = _report_dict(M.monthly_account_report(tables))
    # No hint from the size checks, and no automatic broadcast by Spark: every join shuffles.
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in limits}
    for k in limits:
        spark.conf.set(k, "-1")
    try:
        df = M.monthly_account_report(load_tables(spark, os.path.join(data_dir, extract)),
                                      ReportConfig(broadcast_max_rows=0))
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().sparkPlan().toString()
        shuffled = _report_dict(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == broadcast


def test_tables_know_which_extracts_exist(spark, data_dir, scratch):
    from accountpulse.sources.schemas import SCHEMAS

    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    assert "sessions" in t and "no_such_table" not in t
    assert set(SCHEMAS) <= set(t)
    empty = load_tables(spark, scratch)
    assert "sessions" not in empty and list(empty) == []
    given = empty.with_frames(sessions=t["sessions"])
    assert "sessions" in given and list(given) == ["sessions"]
