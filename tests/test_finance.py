"""Credits, restated months and reconciliation on small hand-worked rows."""

import datetime as dt
from decimal import Decimal

from accountpulse.plans.finance import credit_liability_monthly, month_close_restatements, session_event_reconciliation
from accountpulse.plans.subscriptions import expired_credits
from accountpulse.sources.schemas import SCHEMAS
from accountpulse.sources.tables import Tables

CREDITS = "created_at timestamp, transaction_type string, value long, plan_id string"


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def session(spark, *rows: dict):
    """Made-up sessions for the tests: paid, of company 1, unless told otherwise."""
    usual = {"status": "paid", "b2_type": "B2B", "session_type": "Partnership", "company_id": "1", "day": at(3, 10)}
    names = SCHEMAS["sessions"].fieldNames()
    return spark.createDataFrame([tuple((usual | row).get(n) for n in names) for row in rows], SCHEMAS["sessions"])


def test_expired_credits_odd_rows(spark):
    # Made-up plans and credit transactions for the test.
    plans = spark.createDataFrame([("p1", "session_pack", True, "standard", Decimal("100"), 4),
                                   ("p0", "session_pack", True, "standard", Decimal("50"), 0),
                                   ("pn", "session_pack", True, "standard", None, 2)], SCHEMAS["plans"])
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    tx = spark.createDataFrame([
        (t, "expired", 3, "s1", "p1", "u1"),
        (t, "expired", 3, "s1", "p1", "u1"),
        (t, "granted", 4, "s1", "p1", "u1"),
        (t, "expired", 1, "s2", "p0", "u2"),
        (t, "expired", 2, "s3", "missing", "u3"),
        (t, "expired", 2, "s4", "pn", None),
    ], "created_at timestamp, transaction_type string, value long, subscription_id string, plan_id string, "
       "profile_id string")
    got = sorted((r["subscription_id"], r["credits_expired"], r["expired_value"])
                 for r in expired_credits(tx, plans).collect())
    assert got == [("s1", 3, 75.0), ("s1", 3, 75.0), ("s2", 1, None), ("s3", 2, None), ("s4", 2, None)]


def test_credit_balance_runs_through_months_without_movements(spark):
    plans = spark.createDataFrame([("p", "pack", True, "standard", Decimal("100"), 4)], SCHEMAS["plans"])
    rows = [(at(1, 5), "granted", 8, "p"), (at(3, 5), "used", 3, "p"), (at(3, 6), "expired", 2, "p"), (at(3, 6), "Expired", 9, "p"),
            (at(2, 1), "granted", None, None)]
    got = credit_liability_monthly(spark.createDataFrame(rows, CREDITS), plans).orderBy("plan_id", "base_month").collect()
    assert [(r.plan_id, r.base_month.month, r.balance, r.expired_value, r.balance_value) for r in got] == [
        (None, 2, 0, None, None), (None, 3, 0, None, None), ("p", 1, 8, 0.0, 200.0), ("p", 2, 8, 0.0, 200.0), ("p", 3, 3, 50.0, 75.0)]
    assert credit_liability_monthly(spark.createDataFrame([], CREDITS), plans).collect() == []


def test_a_month_is_restated_by_late_and_corrected_sessions(spark):
    sessions = session(
        spark,
        {"event_id": "kept", "price": Decimal(10), "_synced_at": at(3, 11)},
        {"event_id": "late", "price": Decimal(20), "_synced_at": at(4, 6)},
        {"event_id": "corrected", "price": Decimal(30), "_synced_at": at(3, 11)},
        {"event_id": "corrected", "price": Decimal(25), "_synced_at": at(4, 20)},
        {"event_id": "cancelled", "price": Decimal(40), "_synced_at": at(3, 11)},
        {"event_id": "cancelled", "price": Decimal(40), "_synced_at": at(5, 1), "status": "canceled"},
        {"event_id": "open month", "price": Decimal(50), "_synced_at": at(12, 2), "day": at(12, 1)})
    tables = Tables(spark, frames={"sessions": sessions.unionByName(sessions), "company": spark.createDataFrame([(1, "A")], SCHEMAS["company"]),
                                   "contracts": spark.createDataFrame([], SCHEMAS["contracts"])})
    assert [tuple(r) for r in month_close_restatements(tables).collect()] == [("2026-03", 1, "A", 3, 3, 0, 80.0, 55.0, -25.0)]


def test_reconciliation_names_the_differing_columns(spark):
    ours = session(spark, {"event_id": "same"}, {"event_id": "ours", "price": Decimal(5)},
                   {"event_id": "differs", "price": Decimal(7), "_synced_at": at(3, 12)},
                   {"event_id": "differs", "price": Decimal(1), "_synced_at": at(3, 11)})
    theirs = session(spark, {"event_id": "same"}, {"event_id": "theirs", "price": Decimal(3)},
                     {"event_id": "differs", "status": "Paid"}).selectExpr("*", "'session' AS event_type")
    got = {r.event_id: (r.issue, r.fields, float(r.price_gap)) for r in session_event_reconciliation(ours, theirs).collect()}
    assert got == {"ours": ("missing_in_events", [], 5.0), "theirs": ("missing_in_sessions", [], -3.0),
                   "differs": ("different", ["status", "price"], 7.0)}
