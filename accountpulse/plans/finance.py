"""Finance controls: contribution margin, credits owed, restated months and booked sessions
compared with the platform's own record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import before_local_today, local_date, month_label, month_start, utc_date
from ..operators.asof import with_latest
from ..operators.broadcast import broadcast_if_small
from ..operators.latest import latest_per_id
from .attribution import attribute_companies
from .contracts import in_force
from .coverage import GROUP
from .ledger import CHARGE_PATH, COMPONENT_PATH, FEE_PATH, SESSION_PATH
from .measures import FEE_COMPONENTS, FIXED_TERMS, VARIABLE_TERMS, derived_money, monthly_rollup
from .sessions import session_revenue

c = F.col
MONEY = "decimal(28,6)"
CREDIT_MOVEMENTS = ("granted", "used", "expired")
COMPARED = ("day", "status", "session_type", "company_id", "contract_id", "price", "charge_value", "b2b_paid_value")


def account_margin_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Contribution margin per month and company: all five fixed fees and variable revenue, less
    deductions, card transaction costs and professional compensation.

    A (month, company) has a row if it has any session, charge or fee, whatever the amounts.
    """
    cfg = cfg or ReportConfig()
    prefix = "core_metrics_gmv_b2b_"
    names = [*VARIABLE_TERMS, *FIXED_TERMS, "sessions_sum_b2b_professional_compensation_value", "_coparticipation_price"]
    out = monthly_rollup(tables, cfg, [SESSION_PATH, CHARGE_PATH, FEE_PATH, COMPONENT_PATH], names)
    money = derived_money(cfg, FIXED_TERMS)
    amounts = {
        **{name.removeprefix(f"{prefix}fixed_"): c(name) for name in FIXED_TERMS},
        "fixed": money[f"{prefix}fixed"], "variable": money[f"{prefix}variable"], "gross": money["core_metrics_gross_revenue_b2b"],
        **{name: money[f"sessions_{name}"] for name in ("deductions_saas", "deductions_sessions", "transactions")},
        "compensation": c("sessions_sum_b2b_professional_compensation_value"),
    }
    amounts["fixed_saas"] = amounts.pop("saas")
    out = out.select(*GROUP, *(value.cast(MONEY).alias(name) for name, value in amounts.items())).withColumn(
        "margin", c("gross") + c("deductions_saas") + c("deductions_sessions") + c("transactions") - c("compensation"))
    columns = ["fixed_saas", *FEE_COMPONENTS, "fixed", "variable", "gross", "deductions_saas", "deductions_sessions",
               "transactions", "compensation", "margin"]
    return (out.select(*GROUP, *(c(name).cast("double").alias(name) for name in columns))
            .withColumn("margin_share", F.try_divide("margin", "gross")))


def credit_liability_monthly(transactions: DataFrame, plans: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Session credits granted, used and expired per plan and UTC month, the balance still owed and
    its value at the plan's price per credit.

    Every plan has all months from its first movement to the latest movement of any plan.
    Transactions without a plan form a group of their own, without a price.
    """
    cfg = cfg or ReportConfig()
    monthly = (transactions.where(c("transaction_type").isin(*CREDIT_MOVEMENTS))
               .groupBy("plan_id", month_start(utc_date("created_at")).alias("base_month"))
               .agg(*(F.coalesce(F.sum(F.when(c("transaction_type") == name, c("value"))), F.lit(0)).alias(name)
                      for name in CREDIT_MOVEMENTS)))
    latest = monthly.agg(F.max("base_month")).scalar()
    quiet = (monthly.groupBy("plan_id").agg(F.min("base_month").alias("first"))
             .select("plan_id", F.explode(F.sequence("first", latest, F.expr("interval 1 month"))).alias("base_month"),
                     *(F.lit(0).cast("long").alias(name) for name in CREDIT_MOVEMENTS)))
    months = monthly.unionByName(quiet).groupBy("plan_id", "base_month").agg(*(F.sum(name).alias(name) for name in CREDIT_MOVEMENTS))

    so_far = Window.partitionBy("plan_id").orderBy("base_month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("balance", F.sum(c("granted") - c("used") - c("expired")).over(so_far))
    prices = plans.select(c("id").alias("plan_id"), F.try_divide(c("price").cast("double"), c("credits").cast("double")).alias("credit_price"))
    prices = broadcast_if_small(prices, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    return months.join(prices, "plan_id", "left").select(
        "plan_id", "base_month", *CREDIT_MOVEMENTS, "balance", "credit_price",
        (c("expired") * c("credit_price")).alias("expired_value"), (c("balance") * c("credit_price")).alias("balance_value"))


def month_close_restatements(tables, cfg: ReportConfig | None = None, close_day: int = 6) -> DataFrame:
    """How paid B2B sessions and their revenue per month and company changed after the month was closed.

    A month closes when day ``close_day`` of the next month starts, local time. A version of a
    session holds from its sync until the next one, so it is in the closed figures of its own
    month if the close lies in between, and in the current ones if no version follows.
    """
    cfg = cfg or ReportConfig()
    detail = ["day", "status", "b2_type", "session_type", "company_id", "contract_id", "price", "charge_value", "b2b_paid_value"]
    versions = (tables["sessions"].groupBy("event_id", "_synced_at").agg(F.max(F.struct(*detail)).alias("state"))
                .withColumn("next_sync", F.lead("_synced_at").over(Window.partitionBy("event_id").orderBy("_synced_at")))
                .select("event_id", "_synced_at", "next_sync", "state.*")
                .where((c("status") == "paid") & (c("b2_type") == "B2B")))
    first = month_start(local_date("day", cfg.zone))
    close_date = F.date_add(F.add_months(first, 1), close_day - 1)
    close = F.convert_timezone(F.lit(cfg.zone), F.current_timezone(), close_date.cast("timestamp_ntz")).cast("timestamp")
    states = (versions.where(close_date <= F.lit(cfg.as_of))
              .select("contract_id", c("company_id").try_cast("long").alias("company_ref"), month_label(first).alias("month"),
                      F.coalesce(session_revenue(cfg), F.lit(0)).cast(MONEY).alias("revenue"),
                      ((c("_synced_at") < close) & (c("next_sync").isNull() | (c("next_sync") >= close))).alias("closed"),
                      c("next_sync").isNull().alias("current"))
              .where(c("closed") | c("current")))
    sums = [F.count_if(when).alias(f"{when}_sessions") for when in ("closed", "current")]
    sums += [F.coalesce(F.sum(F.when(c(when), c("revenue"))), F.lit(0)).alias(f"{when}_revenue") for when in ("closed", "current")]
    return attribute_companies(states, tables, cfg).groupBy(*GROUP).agg(*sums).select(
        *GROUP, "closed_sessions", "current_sessions", (c("current_sessions") - c("closed_sessions")).alias("sessions_change"),
        c("closed_revenue").cast("double"), c("current_revenue").cast("double"),
        (c("current_revenue") - c("closed_revenue")).cast("double").alias("revenue_change"))


def session_event_reconciliation(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions that only the session table or only the platform's event table has, and those whose
    values differ, with the names of the differing columns and the gap in price.

    A session counts with its latest-synced row.
    """
    ours = latest_per_id(sessions, "event_id", list(COMPARED)).select("event_id", F.struct(*COMPARED).alias("ours"))
    theirs = events.where(c("event_type") == "session").select("event_id", F.struct(*COMPARED).alias("theirs"))
    differing = F.array_compact(F.array(*(F.when(~c(f"ours.{name}").eqNullSafe(c(f"theirs.{name}")), F.lit(name)) for name in COMPARED)))
    issue = (F.when(c("theirs").isNull(), "missing_in_events").when(c("ours").isNull(), "missing_in_sessions")
             .when(F.size(differing) > 0, "different"))
    gap = F.coalesce("ours.price", F.lit(0)) - F.coalesce("theirs.price", F.lit(0))
    return (ours.join(theirs, "event_id", "full")
            .select("event_id", issue.alias("issue"),
                    F.when(issue == "different", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
                    gap.cast(MONEY).alias("price_gap"))
            .where(c("issue").isNotNull()))


def recurring_fee_audit(payments: DataFrame, recognised: DataFrame, contracts: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Contracts and months whose billed and recognised fees disagree, or that should not have been billed so.

    Covers the months that both tables reach. Both are stacked and summed together, so a
    contract missing in one of them, or without an id, needs no outer join.
    """
    cfg = cfg or ReportConfig()
    billed = payments.select("contract_id", month_start("base_payment_date").alias("base_month"), "company_id",
                             c("monthly_fixed_fee").alias("billed"), F.lit(1).alias("payment"))
    booked = recognised.select("contract_id", month_start("base_month").alias("base_month"), c("monthly_fixed_fee").alias("recognised"),
                               F.lit(1).alias("entry"))
    reach = [rows.agg(F.min("base_month"), F.max("base_month")).first() for rows in (billed, booked)]
    if None in (*reach[0], *reach[1]):
        first, last = dt.date.max, dt.date.min
    else:
        first, last = max(r[0] for r in reach), min(r[1] for r in reach)
    months = (billed.unionByName(booked, allowMissingColumns=True).where(c("base_month").between(first, last))
              .groupBy("contract_id", "base_month")
              .agg(*(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,6)").alias(name) for name in ("billed", "recognised")),
                   F.count("payment").alias("payments"), F.count("entry").alias("entries"), F.min("company_id").alias("least"),
                   F.max("company_id").alias("most"), F.count("company_id").alias("named")))
    known = contracts.select(c("id").alias("contract_id"), c("company_id").alias("owner"), "contract_start", "contract_end",
                             F.lit(True).alias("known"))
    known = broadcast_if_small(known, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    own = (c("least") == c("owner")) & (c("most") == c("owner")) & (c("named") == c("payments"))
    gap = (c("billed") - c("recognised")).cast("decimal(38,6)")
    issues = {
        "unbilled": c("payments") == 0,
        "unrecognised": c("entries") == 0,
        "amount": (c("payments") > 0) & (c("entries") > 0) & (gap != 0),
        "repeated": c("payments") > 1,
        "unknown_contract": c("known").isNull(),
        "inactive": c("known") & ~in_force(F.last_day("base_month"), cfg),
        "other_company": c("known") & (c("payments") > 0) & ~F.coalesce(own, F.lit(False)),
    }
    return (months.join(known, "contract_id", "left")
            .select("contract_id", "base_month", "billed", "recognised", gap.alias("gap"),
                    F.array_compact(F.array(*(F.when(test, name) for name, test in issues.items()))).alias("issues"))
            .where(F.size("issues") > 0))


def latest_paid_sessions(tables, cfg: ReportConfig, *columns: str) -> DataFrame:
    """Each event's latest row, if it is a B2B session paid before today."""
    latest = latest_per_id(tables["sessions"], "event_id", ["day", "status", "b2_type", "company_id", "contract_id", *columns])
    return (latest.where((c("status") == "paid") & (c("b2_type") == "B2B") & before_local_today("day", cfg))
            .withColumn("company_ref", c("company_id").try_cast("long")).drop("company_id"))


def sessions_without_entitlement(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Paid B2B sessions held while their contract was not in force or their subscription not active,
    with what the professional was paid.

    A subscription's state is that of its latest snapshot day up to the session.
    """
    cfg = cfg or ReportConfig()
    sessions = (latest_paid_sessions(tables, cfg, "subscription_subscriptionId", "professionalCompensation")
                .withColumn("local_date", local_date("day", cfg.zone)).withColumnRenamed("subscription_subscriptionId", "subscription_id"))
    sessions = attribute_companies(sessions, tables, cfg)
    # The contract's dates are known only if the contract is.
    known = tables["contracts"].select(c("id").alias("contract_id"), "contract_start", "contract_end", F.lit(True).alias("known"))
    known = broadcast_if_small(known, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    judged = sessions.drop("contract_start", "contract_end").join(known, "contract_id", "left").select(
        "event_id", "local_date", "company_id", "contract_id", "subscription_id", c("professionalCompensation").alias("compensation"),
        (c("known").isNotNull() & ~in_force(c("local_date"), cfg)).alias("contract_lapsed"))
    snapshots = (tables["daily_subscriptions"].groupBy(c("id").alias("subscription_id"), c("base_date").alias("local_date"))
                 .agg(F.max(F.coalesce(c("status") == "active", F.lit(False))).alias("active")))
    return with_latest(judged, snapshots, "subscription_id", "local_date", "snapshot").select(
        "event_id", "local_date", "company_id", "contract_id", "contract_lapsed",
        F.coalesce(~c("snapshot.active"), F.lit(False)).alias("subscription_lapsed"),
        c("snapshot.local_date").alias("snapshot_date"), "compensation").where("contract_lapsed OR subscription_lapsed")
