"""Hand-worked cases: the monthly report, recurring-fee movement and once-per-key sums.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accountpulse.config import ReportConfig
from accountpulse.operators.fanout import fanout_safe_sum
from accountpulse.plans import measures as M
from accountpulse.sources.schemas import SCHEMAS
from accountpulse.sources.tables import Tables

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def frames(spark, **rows):
    """A Tables object whose tables hold the given rows (all other tables empty)."""
    out = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return Tables(spark, None, out)


def d(x):
    return None if x is None else Decimal(str(x))


def session(event, user, day, typ, price, paid_value, comp, code, sub):
    return (event, day, "paid", typ, "B2B", user, "1", "k1", sub, "p1", code, d(price), d(0), d(paid_value),
            d(comp), day)


@pytest.fixture(scope="module")
def report_case(spark):
    """One company, one open-ended direct contract, a corporate standard plan and three sessions."""
    t = frames(
        spark,
        company=[(1, "Acme Ltda")],
        contracts=[("k1", 1, "direct", ts(2023, 1, 1, 12), None)],
        plans=[("p1", "corporate_subscription", True, "standard", d(100), 10)],
        profiles=[("u1", "u1@example.com", ts(2023, 1, 1)), ("u2", "u2@example.com", ts(2023, 1, 1))],
        sessions=[
            session("e1", "u1", ts(2024, 2, 10, 15), "Corporate Sponsored", 100, 0, 60, "v1", "s1"),
            session("e2", "u2", ts(2024, 3, 1, 2), "Corporate Coparticipation", 100, 40, 60, "v2", "s2"),
            session("e3", "u1", ts(2024, 3, 15, 15), "Corporate Sponsored", 100, 0, 60, "v1", "s1"),
        ],
        session_taxonomy=[("e1", "u1"), ("e1", "u1")],
        saas_monthly_fees=[("f1", dt.date(2024, 2, 1), "k1", d(1000))],
        business_charges=[(7, 1, "k1", ts(2024, 2, 20, 12), "session_pack", d(500))],
    )
    cfg = ReportConfig(as_of=dt.date(2024, 3, 15))
    rows = M.monthly_account_report(t, cfg).collect()
    return {r["core_metrics_base_month"]: r.asDict() for r in rows}


def test_report_february(report_case):
    feb = report_case["2024-02"]
    twos = ["validation_code_qty_b2b_eligible", "clients_qty_b2b_users", "clients_qty_b2b_session_users",
            "clients_qty_b2b_engaged_users", "sessions_qty_b2b_paid_sessions",
            "validation_code_qty_b2b_eligible_users_corporate_standard",
            "sessions_qty_sessions_by_corporate_standard_users"]
    for k in twos:
        assert feb[k] == 2, k
    for k in ["sessions_qty_b2b_sponsored_sessions", "sessions_qty_b2b_coparticipation_sessions",
              "zm_actions_qty_company"]:
        assert feb[k] == 1, k
    money = {
        "core_metrics_gmv_b2b_sponsored_sessions": 100, "core_metrics_gmv_b2b_coparticipation_sessions": 40,
        "core_metrics_gmv_b2b_variable_pack": 500, "core_metrics_gmv_b2b_variable": 640,
        "core_metrics_gmv_b2b_fixed": 1000, "core_metrics_gmv_b2b_fixed_saas": 1000,
        "core_metrics_gross_revenue_b2b": 1640, "sessions_sum_b2b_professional_compensation_value": 120,
        "sessions_deductions_saas": -65.5, "sessions_deductions_sessions": -72, "sessions_transactions": -2.05,
    }
    for k, v in money.items():
        assert feb[k] == pytest.approx(v), k
    assert feb["clients_qty_b2b_content_users"] == 0
    assert feb["core_metrics_gmv_b2b_lives"] == 0.0


def test_report_current_month_has_no_paid_sessions(report_case):
    mar = report_case["2024-03"]
    for k in ["validation_code_qty_b2b_eligible", "clients_qty_b2b_users", "zm_actions_qty_company",
              "validation_code_qty_b2b_eligible_users_corporate_standard"]:
        assert mar[k] == 1, k
    for k in ["clients_qty_b2b_session_users", "sessions_qty_b2b_paid_sessions", "clients_qty_b2b_engaged_users"]:
        assert mar[k] == 0, k
    assert mar["core_metrics_gross_revenue_b2b"] == 0.0


def test_report_has_48_columns_in_order(report_case):
    assert list(next(iter(report_case.values())).keys()) == list(M.REPORT_COLUMNS)
    assert len(M.REPORT_COLUMNS) == 48


def test_fanout_safe_sum(spark):
    df = spark.createDataFrame([("g", "a", d(10)), ("g", "a", d(10)), ("g", "b", d(10)), ("g", "c", None),
                                ("g", None, d(99)), ("g", "d", d(-2.5))], "g string, k string, v decimal(18,6)")
    total = fanout_safe_sum(df, ["g"], "k", "v").first()["total"]
    assert float(total) == pytest.approx(17.5)


def test_fanout_safe_sum_empty_group_is_zero(spark):
    df = spark.createDataFrame([("g", "a", d(10))], "g string, k string, v decimal(18,6)")
    out = fanout_safe_sum(df, ["g"], "k", "v", where=F.col("v") < 0).first()["total"]
    assert float(out) == 0.0


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_latest_subscription_status_equals_brute_force(spark, data_dir, extract):
    import os
    from collections import defaultdict

    from accountpulse.plans.subscriptions import latest_subscription_status
    from accountpulse.sources.tables import load_tables

    snaps = load_tables(spark, os.path.join(data_dir, extract))["daily_subscriptions"]
    days = defaultdict(lambda: defaultdict(set))
    for r in snaps.select("id", "base_date", "status").collect():
        if r["id"] is not None:
            days[r["id"]][r["base_date"]].add(r["status"])
    got = {r["id"]: r for r in latest_subscription_status(snaps).collect()}
    assert set(got) == set(days)
    for sid, by_day in days.items():
        g = got[sid]
        last = max(by_day)
        assert (g["first_seen"], g["last_seen"], g["snapshot_days"]) == (min(by_day), last, len(by_day))
        # With several statuses on the last day the choice is open; any of them will do.
        assert g["status"] in by_day[last]


def test_report_top_is_the_newest_rows_of_the_report(spark, data_dir):
    import os

    from accountpulse.sources.tables import load_tables

    cfg = ReportConfig(limit=50)
    folder = os.path.join(data_dir, "sf0.01")
    full = [r.asDict() for r in M.monthly_account_report(load_tables(spark, folder), cfg).collect()]
    top = [r.asDict() for r in M.monthly_account_report_top(load_tables(spark, folder), cfg).collect()]
    months = sorted({r["core_metrics_base_month"] for r in full}, reverse=True)
    rank = {m: i for i, m in enumerate(months)}
    want = sorted(full, key=lambda r: (rank[r["core_metrics_base_month"]], r["company_id"],
                                       r["company_name"] is None, r["company_name"] or ""))[:50]
    assert len(full) > 50
    assert top == want
