"""Facts that only some rows show: payments without use, staff-only months, old access codes.

All names, ids and amounts are made up for the tests.
"""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from accountpulse.config import ReportConfig
from accountpulse.operators.keyfilter import rows_with_key
from accountpulse.plans import measures
from accountpulse.plans.contracts import pack_charges
from accountpulse.plans.coverage import account_coverage_monthly
from accountpulse.plans.engagement import access_code_activation_monthly, engagement_channels_monthly
from accountpulse.sources.tables import load_tables

from .test_cases import d, frames, session, ts

CFG = ReportConfig(as_of=dt.date(2024, 3, 15), months=3)


def action(number, source, day, user, code=None, contract="k1", **other):
    names = ("content_id", "subscope", "items", "interaction", "professional_id", "journey_start", "screen_path")
    return (f"a{number}", source, day, user, contract, "p1", "s1", code, *(other.get(n) for n in names), day)


@pytest.fixture(scope="module")
def tables(spark):
    jan, feb, mar = (ts(2024, m, 10, 12) for m in (1, 2, 3))
    none = (None,) * 6
    return frames(
        spark,
        company=[(1, "Acme Ltda"), (2, "Beta SA"), (3, "HR Month Promo")],
        contracts=[("k1", 1, "direct", ts(2023, 1, 1, 12), None), ("k2", 2, "direct", ts(2023, 1, 1, 12), None),
                   ("k3", 3, "direct", ts(2023, 1, 1, 12), None)],
        plans=[("p1", "corporate_subscription", True, "standard", d(100), 10), ("p2", "other", True, "standard", d(1), 1)],
        profiles=[(u, None, jan) for u in ("u1", "u2", "u3")],
        sessions=[session("e1", "u1", feb, "Corporate Sponsored", 100, 0, 60, "v1", "s1")],
        app_actions=[action(1, "home", ts(2020, 5, 1), None, "old"), action(2, "mood_tracker", feb, "u1"),
                     action(3, "journey", feb, "u2", journey_start=True), action(3, "home", feb, "u2"),
                     action(4, "journey", feb, "ghost", journey_start=True), action(5, "home", mar, "u3", "late")],
        daily_validation_code=[("old", dt.date(2024, 2, 1), True, "k1", "p2"), ("late", dt.date(2024, 2, 1), True, "k1", "p2"),
                               ("never", dt.date(2024, 2, 1), True, "k1", "p2"), ("idle", dt.date(2024, 2, 1), None, "k1", "p2")],
        platform_events=[("r1", "rating", feb, *none[:3], "k1", *none[:3], "u3", "p1", "s1", None, 5),
                         ("r2", "wellbeing", feb, *none[:3], "k1", *none[:3], "u2", "p1", "s1", None, 2)],
        portal_actions=[("z1", feb, 2, None, "device", "one@staffdesk.example", "home", "admin"),
                        ("z2", jan, 2, None, "device", "one@staffdesk.example", "home", "admin")],
        saas_fee_payments=[(dt.date(2024, 1, 5), 2, "Beta SA", "k2", d(70))] * 2 + [(dt.date(2024, 1, 5), 3, "x", "k3", d(70))],
        gmv_b2b_fixed=[("g1", dt.date(2024, 3, 1), "k2", "p1", "eligible", d(5)), ("g2", dt.date(2024, 3, 1), "k2", "p1", "activation", d(7)),
                       ("g3", dt.date(2024, 3, 1), "k2", "p1", "member", d(11))],
        business_charges=[(7, 1, "k1", feb, "session-pack", d(500)), (8, 1, "k1", feb, "session_pack_plus", d(3)),
                          (9, 1, "k1", feb, "sessionpack", d(3))],
    )


def by_month(df):
    return {(r[0], r["company_id"]): r for r in df.collect()}


def test_report_has_payments_and_all_fixed_fees(tables):
    found = by_month(measures.monthly_account_report(tables, CFG))
    assert set(found) == {("2024-01", 2), ("2024-02", 1), ("2024-02", 2), ("2024-03", 1), ("2024-03", 2)}
    fees = found["2024-03", 2]
    assert [fees[f"core_metrics_gmv_b2b_fixed{x}"] for x in ("", "_saas", "_eligible", "_activation")] == [23, 0, 5, 7]
    assert fees["sessions_deductions_saas"] == pytest.approx(-23 * 0.0655)
    feb = found["2024-02", 1]
    assert feb["core_metrics_gmv_b2b_variable_pack"] == 500
    assert feb["clients_qty_b2b_engaged_users"] == 3 and feb["validation_code_qty_b2b_eligible"] == 4


def test_a_month_of_staff_visits_is_no_sign_of_life(tables):
    found = by_month(measures.portal_usage_monthly(tables, CFG))
    assert {k: (r["zm_actions_qty_company"], r["zm_actions_qty_users"], r["zm_actions_qty_actions"]) for k, r in found.items()} == {
        ("2024-02", 2): (0, 0, 1), ("2024-01", 2): (1, 0, 1)}


def test_session_packs_in_both_spellings(tables):
    assert [r["id"] for r in pack_charges(tables["business_charges"], tables["contracts"], CFG).collect()] == [7]


def test_coverage_counts_every_row_once(tables):
    found = {k: tuple(r)[3:] for k, r in by_month(account_coverage_monthly(tables, CFG)).items()}
    assert found == {("2024-01", 2): (0, 1, 0, 2, 0, True), ("2024-02", 1): (7, 0, 4, 0, 3, False),
                     ("2024-02", 2): (0, 1, 0, 0, 0, False), ("2024-03", 1): (1, 0, 0, 0, 0, False), ("2024-03", 2): (0, 0, 0, 0, 3, False)}


def test_channels_overlap_and_join(tables):
    rows = engagement_channels_monthly(tables, CFG).collect()
    assert {r["channel"]: (r["users"], r["only_users"]) for r in rows} == {
        "session": (1, 0), "mood": (1, 0), "journey": (1, 0), "form": (1, 0), "rating": (1, 1), "any": (3, 1)}


def test_codes_used_before_the_window_count(tables):
    found = {k: tuple(r)[3:] for k, r in by_month(access_code_activation_monthly(tables, CFG)).items()}
    assert found == {("2024-02", 1): (4, 4, 2, 0.5), ("2024-03", 1): (1, 1, 1, 1.0)}


def test_rows_with_key_equals_a_semi_join(spark):
    rows = spark.range(3000).select((F.col("id") % 700).alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("m"))
    keys = rows.where("k % 7 = 0").select("k", "m").unionByName(spark.createDataFrame([(None, 1)], "k long, m long"))
    expected = sorted(map(tuple, rows.join(keys, ["k", "m"], "left_semi").collect()))
    for max_rows in (0, 5000):
        assert sorted(map(tuple, rows_with_key(rows, keys, ["k", "m"], max_rows).collect())) == expected


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_registered_users_are_checked_in_one_pass_at_any_size(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    bounds = [ReportConfig(broadcast_max_rows=n) for n in (2_000_000, 0)]
    scans = [plan_of(measures.monthly_rollup(t, cfg, ["home", "daily_subscriptions"], ["clients_qty_b2b_users"])).count("FileScan")
             for cfg in bounds]
    assert scans[0] == scans[1] == 6  # two facts, four dimensions
    small, large = (measures.engagement_monthly(t, cfg) for cfg in bounds)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_top_rows_read_only_the_months_they_need(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    cfg = ReportConfig(limit=20)
    assert measures.newest_months(t, cfg) == 1
    top = measures.monthly_account_report_top(t, cfg)
    assert re.search(r"GreaterThanOrEqual\(day,2026-12-01", plan_of(top))
    whole = measures.monthly_account_report(t, cfg).orderBy(F.desc("core_metrics_base_month"), "company_id", "company_name").limit(20)
    assert top.collect() == whole.collect()
