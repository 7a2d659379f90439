"""Monthly per-account measures: counts of users, codes, sessions and portal
visitors, and revenue sums that count each session, charge or fee row once.

Every measure is declared once (``MEASURES``) as a filtered distinct count or a
once-per-key sum over one kind of entity. A family query (eligibility,
engagement, session volume, ...) and the full report only differ in which
ledger paths they read and which measures they ask for; all of them run
through the same two-level rollup (``operators.rollup``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import before_local_today, month_label
from ..operators.broadcast import is_small
from ..operators.rollup import DistinctCount, Entity, Membership, OnceSum, distinct_rollup
from ..sources.schemas import APP_SOURCES
from .attribution import attributed_ledger, kept_accounts
from .contracts import in_force, pack_charge
from .coverage import GROUP, SOURCES, source_counts
from .ledger import (ANSWER_PATHS, CHARGE_PATH, COMPONENT_PATH, FEE_PATH, PORTAL_PATH, REPORT_PATHS, SESSION_PATH,
                     SNAPSHOT_PATH)
from .portal import is_external

c = F.col

# Session types as stored for each kind of corporate session.
SESSION_TYPES = {
    "sponsored": "Corporate Sponsored",
    "regular": "Corporate Regular",
    "employee": "Corporate Employee",
    "coparticipation": "Corporate Coparticipation",
    "distribution": "Distribution",
    "partnership": "Partnership",
}

# Fixed fees besides the recurring one.
FEE_COMPONENTS = ("eligible", "activation", "member", "session_member")

# Employer-portal scopes with their own visitor count.
PORTAL_SCOPES = {
    "insights": "insights",
    "atlas": "atlas",
    "ibc": "ibc",
    "sessions": "sessions",
    "employee_management": "employee",
}


# ---------------------------------------------------------------- row predicates

def paid(cfg: ReportConfig) -> Column:
    """A session paid before local midnight of ``as_of``."""
    return ((c("path") == SESSION_PATH) & (c("status") == "paid") & c("row_id").isNotNull()
            & before_local_today("ts", cfg))


def played() -> Column:
    return ((c("path") == "content") & (c("subscope") == "player") & (c("interaction") == "open")
            & c("content_id").isNotNull() & c("user_id").isNotNull())


def chatted() -> Column:
    return ((c("path") == "chat") & (c("subscope") == "talk") & (c("items") == "professional")
            & (c("interaction") == "open") & c("professional_id").isNotNull())


def mood_entry() -> Column:
    return (c("path") == "mood_tracker") & c("user_id").isNotNull()


def answered() -> Column:
    """A user's rating, form or wellbeing answer."""
    return c("path").isin(*ANSWER_PATHS) & c("user_id").isNotNull()


def _when_path(path_test: Column, value: Column) -> Column:
    return F.when(path_test, value)


# ---------------------------------------------------------------- entities and measures

def entities() -> dict[str, Entity]:
    return {
        "row": Entity("row", F.lit("")),
        "company": Entity("company", c("company_id")),
        "code": Entity("code", c("validation_code")),
        "user": Entity("user", c("user_id")),
        "event": Entity("event", _when_path(c("path") == SESSION_PATH, c("row_id"))),
        "content": Entity("content", _when_path(c("path") == "content", c("content_id"))),
        "mood": Entity("mood", _when_path(c("path") == "mood_tracker", c("action_id"))),
        "visitor": Entity("visitor", _when_path(c("path") == PORTAL_PATH, c("visitor"))),
        "portal_action": Entity("portal_action", _when_path(c("path") == PORTAL_PATH, c("action_id"))),
        "charge": Entity("charge", _when_path(c("path") == CHARGE_PATH, c("row_id"))),
        "fee": Entity("fee", _when_path(c("path").isin(FEE_PATH, COMPONENT_PATH), F.concat("path", F.lit(":"), "row_id"))),
    }


def measures(cfg: ReportConfig) -> dict[str, DistinctCount | OnceSum]:
    """Every base measure of the report, by output name."""
    p = paid(cfg)
    corp = c("corp")
    engaged = corp & (p | mood_entry() | played() | F.coalesce(c("journey_started"), F.lit(False)) | chatted() | answered())
    ext = is_external(c("email"), cfg.staff_pattern)
    m: list[DistinctCount | OnceSum] = [
        DistinctCount("validation_code_qty_b2b_eligible", "code", c("eligible")),
        DistinctCount("clients_qty_b2b_users", "user", corp, needs_member=True),
        DistinctCount("clients_qty_b2b_session_users", "user", corp & p, needs_member=True),
        DistinctCount("clients_qty_b2b_content_users", "user", corp & played() & c("contract_id").isNotNull(),
                      needs_member=True),
        DistinctCount("clients_qty_b2b_mood_tracker_users", "user", corp & mood_entry()),
        DistinctCount("clients_qty_b2b_engaged_users", "user", engaged, needs_member=True),
        DistinctCount("sessions_qty_b2b_paid_sessions", "event", p & (c("b2_type") == "B2B")),
    ]
    for key, typ in SESSION_TYPES.items():
        m.append(DistinctCount(f"sessions_qty_b2b_{key}_sessions", "event", p & (c("session_type") == typ)))
    m += [
        DistinctCount("content_qty_unique_opened_content", "content", c("interaction") == "open"),
        DistinctCount("mood_tracker_qty_moods_tracked", "mood"),
        DistinctCount("zm_actions_qty_users", "visitor", ext),
        DistinctCount("zm_actions_qty_company", "company", ext),
    ]
    for key, scope in PORTAL_SCOPES.items():
        m.append(DistinctCount(f"zm_actions_qty_{key}_users", "visitor", ext & (c("scope") == scope)))
    m += [
        DistinctCount("zm_actions_qty_admin_users", "visitor", ext & (c("role") == "admin")),
        DistinctCount("zm_actions_qty_actions", "portal_action"),
        OnceSum("core_metrics_gmv_b2b_sponsored_sessions", "event", c("price"),
                p & (c("session_type") == SESSION_TYPES["sponsored"])),
        OnceSum("core_metrics_gmv_b2b_regular_sessions", "event", c("charge_value"),
                p & (c("session_type") == SESSION_TYPES["regular"])),
        OnceSum("core_metrics_gmv_b2b_employee_sessions", "event", c("price"),
                p & (c("session_type") == SESSION_TYPES["employee"])),
        OnceSum("core_metrics_gmv_b2b_coparticipation_sessions", "event", c("b2b_paid_value"),
                p & (c("session_type") == SESSION_TYPES["coparticipation"])),
        OnceSum("core_metrics_gmv_b2b_variable_distribution_sessions", "event", c("charge_value"),
                p & (c("session_type") == SESSION_TYPES["distribution"])),
        OnceSum("core_metrics_gmv_b2b_partnership_sessions", "event", c("price"),
                p & (c("session_type") == SESSION_TYPES["partnership"])),
        OnceSum("core_metrics_gmv_b2b_lives", "charge", c("amount"), c("charge_type") == "live"),
        OnceSum("core_metrics_gmv_b2b_other", "charge", c("amount"), c("charge_type") == "other"),
        OnceSum("core_metrics_gmv_b2b_variable_pack", "charge", c("amount"), pack_charge(c("charge_type"), c("contract_type"))),
        OnceSum("core_metrics_gmv_b2b_fixed_saas", "fee", c("amount"), (c("path") == FEE_PATH) & in_force(F.last_day("date"), cfg)),
        *(OnceSum(f"core_metrics_gmv_b2b_fixed_{name}", "fee", c("amount"), c("component") == name) for name in FEE_COMPONENTS),
        OnceSum("sessions_sum_b2b_professional_compensation_value", "event", c("compensation"),
                p & (c("b2_type") == "B2B")),
        OnceSum("_coparticipation_price", "event", c("price"),
                p & (c("session_type") == SESSION_TYPES["coparticipation"])),
        DistinctCount("validation_code_qty_b2b_eligible_users_corporate_standard", "code", c("standard")),
        DistinctCount("sessions_qty_sessions_by_corporate_standard_users", "event", p & c("standard")),
    ]
    return {x.name: x for x in m}


VARIABLE_TERMS = (
    "core_metrics_gmv_b2b_sponsored_sessions", "core_metrics_gmv_b2b_regular_sessions",
    "core_metrics_gmv_b2b_employee_sessions", "core_metrics_gmv_b2b_coparticipation_sessions",
    "core_metrics_gmv_b2b_variable_distribution_sessions", "core_metrics_gmv_b2b_partnership_sessions",
    "core_metrics_gmv_b2b_lives", "core_metrics_gmv_b2b_other", "core_metrics_gmv_b2b_variable_pack",
)

FIXED_TERMS = ("core_metrics_gmv_b2b_fixed_saas", *(f"core_metrics_gmv_b2b_fixed_{name}" for name in FEE_COMPONENTS))

# The report's columns in order: keys, then counts and money as the business reads them.
REPORT_COLUMNS = (
    "core_metrics_base_month", "company_id", "company_name",
    "validation_code_qty_b2b_eligible", "clients_qty_b2b_users", "clients_qty_b2b_session_users",
    "clients_qty_b2b_content_users", "clients_qty_b2b_mood_tracker_users", "clients_qty_b2b_engaged_users",
    "sessions_qty_b2b_paid_sessions", "sessions_qty_b2b_sponsored_sessions", "sessions_qty_b2b_regular_sessions",
    "sessions_qty_b2b_employee_sessions", "sessions_qty_b2b_coparticipation_sessions",
    "sessions_qty_b2b_distribution_sessions", "sessions_qty_b2b_partnership_sessions",
    "content_qty_unique_opened_content", "mood_tracker_qty_moods_tracked",
    "zm_actions_qty_users", "zm_actions_qty_company", "zm_actions_qty_insights_users",
    "zm_actions_qty_atlas_users", "zm_actions_qty_ibc_users", "zm_actions_qty_sessions_users",
    "zm_actions_qty_employee_management_users", "zm_actions_qty_admin_users", "zm_actions_qty_actions",
    "core_metrics_gross_revenue_b2b", "core_metrics_gmv_b2b_variable",
    *VARIABLE_TERMS[:6], *VARIABLE_TERMS[6:],
    "core_metrics_gmv_b2b_fixed", "core_metrics_gmv_b2b_fixed_saas", "core_metrics_gmv_b2b_fixed_eligible",
    "core_metrics_gmv_b2b_fixed_activation", "sessions_sum_b2b_professional_compensation_value",
    "sessions_deductions_saas", "sessions_deductions_sessions", "sessions_transactions",
    "validation_code_qty_b2b_eligible_users_corporate_standard",
    "sessions_qty_sessions_by_corporate_standard_users",
)


# ---------------------------------------------------------------- rollup driver

def monthly_rollup(tables, cfg: ReportConfig, paths: Sequence[str], names: Sequence[str],
                   presence: bool = True) -> DataFrame:
    """Roll the attributed ledger of ``paths`` up to (month, company) with the measures ``names``.

    With ``presence`` every (month, company) with any row of those paths appears.
    """
    catalog = measures(cfg)
    wanted = [catalog[n] for n in names]
    kinds = {m.kind for m in wanted} | ({"row"} if presence else set())
    ents = [e for k, e in entities().items() if k in kinds]
    need_journey = any(m.name == "clients_qty_b2b_engaged_users" for m in wanted) and any(
        p in APP_SOURCES for p in paths)
    rows = attributed_ledger(tables, cfg, paths=paths, with_journey=need_journey)
    rows = rows.withColumn("month", month_label("date"))
    membership = None
    if any(isinstance(m, DistinctCount) and m.needs_member for m in wanted):
        profiles = tables["profiles"].select("_id")
        small = is_small(profiles, cfg.broadcast_max_rows, cache_key=(id(tables), getattr(tables, "folder", None),
                                                                       "profiles"),
                         max_bytes=cfg.broadcast_max_bytes)
        membership = Membership("user", profiles, broadcast=small)
    return distinct_rollup(rows, GROUP, ents, wanted, membership)


def _as_double(x: Column) -> Column:
    return x.cast("double")


def _keys(df: DataFrame) -> list[Column]:
    return [c(k) for k in GROUP]


def eligibility_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct eligible access codes per month and company, and those of standard corporate contracts."""
    cfg = cfg or ReportConfig()
    names = ["validation_code_qty_b2b_eligible", "validation_code_qty_b2b_eligible_users_corporate_standard"]
    out = monthly_rollup(tables, cfg, [SESSION_PATH, *APP_SOURCES, SNAPSHOT_PATH], names)
    return out.select(*GROUP, *names)


ENGAGEMENT = ("clients_qty_b2b_users", "clients_qty_b2b_session_users", "clients_qty_b2b_content_users",
              "clients_qty_b2b_mood_tracker_users", "clients_qty_b2b_engaged_users")


def engagement_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct corporate users per month and company: all, with paid sessions, playing content,
    tracking mood, and engaged in any of these ways (or a journey start or a chat)."""
    cfg = cfg or ReportConfig()
    out = monthly_rollup(tables, cfg, [SESSION_PATH, *APP_SOURCES, SNAPSHOT_PATH], ENGAGEMENT)
    return out.select(*GROUP, *ENGAGEMENT)


SESSION_VOLUME = ("sessions_qty_b2b_paid_sessions", *[f"sessions_qty_b2b_{k}_sessions" for k in SESSION_TYPES],
                  "sessions_qty_sessions_by_corporate_standard_users")


def session_volume_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct paid sessions per month and company: B2B, by session type and by standard users."""
    cfg = cfg or ReportConfig()
    out = monthly_rollup(tables, cfg, [SESSION_PATH], SESSION_VOLUME)
    return out.select(*GROUP, *SESSION_VOLUME)


def content_mood_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct contents opened and distinct mood entries per month and company."""
    cfg = cfg or ReportConfig()
    names = ["content_qty_unique_opened_content", "mood_tracker_qty_moods_tracked"]
    out = monthly_rollup(tables, cfg, list(APP_SOURCES), names)
    return out.select(*GROUP, *names)


PORTAL_USAGE = ("zm_actions_qty_users", "zm_actions_qty_company", *[f"zm_actions_qty_{k}_users" for k in PORTAL_SCOPES],
                "zm_actions_qty_admin_users", "zm_actions_qty_actions")


def portal_usage_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct external employer-portal visitors per month and company, by scope and admin role,
    and all portal actions (staff included).

    ``zm_actions_qty_company`` is 1 if the company shows any sign of life of its own in the
    month: an external visitor, or a row of any other fact.
    """
    cfg = cfg or ReportConfig()
    out = monthly_rollup(tables, cfg, [PORTAL_PATH], PORTAL_USAGE)
    others = source_counts(tables, cfg, [name for name in SOURCES if name not in ("portal_actions", "platform_events",
                                                                                "daily_validation_code", "gmv_b2b_fixed")])
    others = others.select(*GROUP, F.lit(1).cast("long").alias("_other")).distinct()
    alive = F.greatest("zm_actions_qty_company", F.coalesce("_other", F.lit(0)))
    return (out.join(others, list(GROUP), "left").withColumn("zm_actions_qty_company", alive)
            .select(*GROUP, *PORTAL_USAGE))


def _variable_total(df_cols) -> Column:
    total = None
    for t in VARIABLE_TERMS:
        total = c(t) if total is None else total + c(t)
    return total


def variable_revenue_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Variable B2B revenue per month and company: paid sessions by type, business charges by kind."""
    cfg = cfg or ReportConfig()
    out = monthly_rollup(tables, cfg, [SESSION_PATH, CHARGE_PATH], VARIABLE_TERMS)
    return out.select(*GROUP, *[_as_double(c(t)).alias(t) for t in VARIABLE_TERMS],
                      _as_double(_variable_total(out.columns)).alias("core_metrics_gmv_b2b_variable"))


def fixed_revenue_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Recognised recurring fee per month and company of contracts active at month end."""
    cfg = cfg or ReportConfig()
    out = monthly_rollup(tables, cfg, [FEE_PATH], ["core_metrics_gmv_b2b_fixed_saas"])
    fixed = _as_double(c("core_metrics_gmv_b2b_fixed_saas"))
    return out.select(*GROUP, fixed.alias("core_metrics_gmv_b2b_fixed_saas"), fixed.alias("core_metrics_gmv_b2b_fixed"))


def derived_money(cfg: ReportConfig, fixed_terms: Sequence[str]) -> dict[str, Column]:
    """Report measures computed from the base sums (decimals, converted to double last)."""
    fixed = reduce(add, map(c, fixed_terms)).cast("decimal(28,6)")
    variable = _variable_total(None).cast("decimal(28,6)")
    session_base = (c("core_metrics_gmv_b2b_sponsored_sessions") + c("core_metrics_gmv_b2b_regular_sessions")
                    + c("core_metrics_gmv_b2b_employee_sessions")
                    + c("core_metrics_gmv_b2b_coparticipation_sessions")
                    + c("core_metrics_gmv_b2b_variable_pack")).cast("decimal(28,6)")
    transactions_base = (c("_coparticipation_price") + c("core_metrics_gmv_b2b_employee_sessions")).cast(
        "decimal(28,6)")
    return {
        "core_metrics_gross_revenue_b2b": fixed + variable,
        "core_metrics_gmv_b2b_variable": variable,
        "core_metrics_gmv_b2b_fixed": fixed,
        "sessions_deductions_saas": fixed * F.lit(-cfg.fixed_deduction_rate),
        "sessions_deductions_sessions": session_base * F.lit(-cfg.session_deduction_rate),
        "sessions_transactions": transactions_base * F.lit(-cfg.transaction_rate),
    }


GROSS = ("core_metrics_gross_revenue_b2b", "sessions_sum_b2b_professional_compensation_value",
         "sessions_deductions_saas", "sessions_deductions_sessions", "sessions_transactions")


def gross_revenue_and_costs(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Gross B2B revenue (fixed + variable), professional compensation, deductions and card
    transaction costs per month and company."""
    cfg = cfg or ReportConfig()
    names = [*VARIABLE_TERMS, "core_metrics_gmv_b2b_fixed_saas", "sessions_sum_b2b_professional_compensation_value",
             "_coparticipation_price"]
    out = monthly_rollup(tables, cfg, [SESSION_PATH, CHARGE_PATH, FEE_PATH], names)
    d = derived_money(cfg, FIXED_TERMS[:1])
    d["sessions_sum_b2b_professional_compensation_value"] = c("sessions_sum_b2b_professional_compensation_value")
    return out.select(*GROUP, *[_as_double(d[n]).alias(n) for n in GROSS])


def monthly_account_report(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """All report measures per (month, company) of the window, from every fact path.

    One rollup over the whole attributed ledger: every (month, company) with any
    kept activity, fee or payment has a row, and every measure is 0 where nothing matches.
    """
    cfg = cfg or ReportConfig()
    catalog = measures(cfg)
    out = monthly_rollup(tables, cfg, REPORT_PATHS, list(catalog))
    cols = {"core_metrics_base_month": c("month"), "company_id": c("company_id"), "company_name": c("company_name")}
    cols |= {name: c(name) if isinstance(m, DistinctCount) else _as_double(c(name)) for name, m in catalog.items()}
    cols |= {name: _as_double(value) for name, value in derived_money(cfg, FIXED_TERMS).items()}
    return out.select(*[cols[n].alias(n) for n in REPORT_COLUMNS])


def newest_months(tables, cfg: ReportConfig) -> int:
    """How many of the window's newest months hold at least ``cfg.limit`` rows of the report.

    Companies are counted for as few months as could hold them, then for twice as many and so
    on, so a large extract is read for its last month only.
    """
    companies = kept_accounts(tables["company"], cfg).count()
    months = max(1, ceil(cfg.limit / max(companies, 1)))
    while months < cfg.months:
        found = source_counts(tables, cfg.with_(months=months), SOURCES).select("month", "company_id").distinct()
        if found.limit(cfg.limit).count() == cfg.limit:
            break
        months *= 2
    return min(months, cfg.months)


def monthly_account_report_top(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """The newest ``cfg.limit`` rows of the report: month descending, then company id and name.

    Only the months that these rows belong to are read and computed.
    """
    cfg = cfg or ReportConfig()
    rep = monthly_account_report(tables, cfg.with_(months=newest_months(tables, cfg)))
    return rep.orderBy(F.desc("core_metrics_base_month"), F.asc_nulls_last("company_id"),
                       F.asc_nulls_last("company_name")).limit(cfg.limit)
