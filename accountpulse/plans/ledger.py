"""The activity ledger: every fact table stacked into one row set.

Each fact row of the reporting window becomes one ledger row tagged with its
``path`` (the fact it came from), its business ``date`` and a common set of
keys (user, contract, plan, subscription, access code, action, company
reference). Facts are stacked with a union, so facts never multiply each
other and the union itself needs no shuffle; each branch reads only the
columns and the date range it needs.

Besides the conformed keys, the internal (wide) ledger carries the detail
columns the measures read — session status and money, content interaction,
portal scope — NULL on the paths that do not have them. Column pruning keeps
every branch narrow for a given consumer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import date_in_window, instant_in_window, local_date
from ..operators.keyfilter import likely_rows, rows_with_key
from ..sources.schemas import APP_SOURCES

SESSION_PATH = "sessions"
SNAPSHOT_PATH = "daily_subscriptions"
PORTAL_PATH = "portal"
CHARGE_PATH = "business_charge"
FEE_PATH = "b2b_saas"

# Every path of the ledger: sessions, one per app-action source, subscription
# snapshots, employer portal, business charges and recognised monthly fees.
LEDGER_PATHS = (SESSION_PATH, *APP_SOURCES, SNAPSHOT_PATH, PORTAL_PATH, CHARGE_PATH, FEE_PATH)

# Facts that only the account report and its checks read: access-code snapshots, answers and
# ratings of users, the other fixed fees, and payments of the recurring fee.
CODE_PATH = "access_code"
ANSWER_PATHS = ("rating", "typeform", "wellbeing")
COMPONENT_PATH = "b2b_fixed"
PAYMENT_PATH = "fee_payment"
REPORT_PATHS = (*LEDGER_PATHS, CODE_PATH, *ANSWER_PATHS, COMPONENT_PATH, PAYMENT_PATH)

# Detail columns of the wide ledger and their types; NULL on paths without them.
DETAIL_COLUMNS = {
    "ts": "timestamp", "status": "string", "session_type": "string", "b2_type": "string",
    "price": "decimal(18,6)", "charge_value": "decimal(18,6)", "b2b_paid_value": "decimal(18,6)",
    "compensation": "decimal(18,6)", "content_id": "string", "subscope": "string", "items": "string",
    "interaction": "string", "professional_id": "string", "journey_started": "boolean",
    "sub_status": "string", "visitor": "string", "email": "string", "scope": "string", "role": "string",
    "charge_type": "string", "amount": "decimal(18,6)", "component": "string", "code_active": "boolean",
}

# Keys that a path may lack, with their types.
KEY_COLUMNS = {name: "string" for name in ("row_id", "user_id", "plan_id", "subscription_id", "validation_code", "action_id")}
KEY_COLUMNS["company_ref"] = "long"

LEDGER_COLUMNS = ("path", "date", "row_id", "user_id", "contract_id", "plan_id", "subscription_id",
                  "validation_code", "action_id", "company_ref")


def session_users(sessions: DataFrame, taxonomy: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Sessions with their resolved user: own ``profileId``, else each distinct taxonomy user.

    Adds ``user_id`` and ``user_source`` ('session', 'taxonomy' or 'none'). A session
    without a profile yields one row per distinct non-NULL taxonomy user of its
    event, or a single row with a NULL user when there is none. Only the sessions
    without a profile (a small share) and the taxonomy rows of such sessions take part in
    the join.
    """
    own = (sessions.where(F.col("profileId").isNotNull())
           .withColumn("user_id", F.col("profileId"))
           .withColumn("user_source", F.lit("session")))
    anonymous = sessions.where(F.col("profileId").isNull())
    tax = (likely_rows(taxonomy.where(F.col("profileId").isNotNull()), anonymous, ["event_id"],
                       (cfg or ReportConfig()).broadcast_max_rows)
           .select("event_id", F.col("profileId").alias("_tax_user")).distinct())
    missing = (anonymous
               .join(tax, "event_id", "left")
               .withColumn("user_id", F.col("_tax_user"))
               .withColumn("user_source", F.when(F.col("_tax_user").isNull(), "none").otherwise("taxonomy"))
               .drop("_tax_user"))
    return own.unionByName(missing)


def _sessions_branch(tables, cfg: ReportConfig) -> DataFrame:
    s = tables["sessions"].where(instant_in_window("day", cfg))
    s = session_users(s, tables["session_taxonomy"], cfg)
    return s.select(
        F.lit(SESSION_PATH).alias("path"),
        local_date("day", cfg.zone).alias("date"),
        F.col("day").alias("ts"),
        F.col("event_id").alias("row_id"),
        "user_id", "contract_id",
        F.col("subscription_planId").alias("plan_id"),
        F.col("subscription_subscriptionId").alias("subscription_id"),
        F.col("subscription_validationCode").alias("validation_code"),
        F.lit(None).cast("string").alias("action_id"),
        F.col("company_id").try_cast("long").alias("company_ref"),
        "status", "session_type", "b2_type", "price", "charge_value", "b2b_paid_value",
        F.col("professionalCompensation").alias("compensation"),
    )


def started_journey() -> Column:
    """An app action that is itself the start of a journey."""
    return F.coalesce((F.col("source") == "journey") & F.col("journey_start") & F.col("user_id").isNotNull()
                      & F.col("action_id").isNotNull(), F.lit(False))


def journey_start_keys(app: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct (local date, user, action) of app actions that started a journey."""
    return (app.where(started_journey())
            .select(local_date("base_date", cfg.zone).alias("date"), "user_id", "action_id")
            .distinct())


def _app_branch(tables, cfg: ReportConfig, sources: Iterable[str] | None, with_journey: bool) -> DataFrame:
    app = tables["app_actions"].where(instant_in_window("base_date", cfg))
    rows = app if sources is None else app.where(F.col("source").isin(list(sources)))
    rows = rows.select(
        F.col("source").alias("path"),
        local_date("base_date", cfg.zone).alias("date"),
        F.col("base_date").alias("ts"),
        F.col("action_id").alias("row_id"),
        "user_id", "contract_id", "plan_id", "subscription_id", "validation_code", "action_id",
        F.lit(None).cast("long").alias("company_ref"),
        "content_id", "subscope", "items", "interaction", "professional_id",
        started_journey().alias("journey_started"),
    )
    if not with_journey:
        return rows.drop("journey_started")
    # Other rows under the key of a start, such as a corrected delivery of the same action.
    others = rows_with_key(rows.where(~F.col("journey_started")), journey_start_keys(app, cfg), ["date", "user_id", "action_id"],
                           cfg.broadcast_max_rows)
    return rows.unionByName(others.withColumn("journey_started", F.lit(True)))


def _snapshot_branch(tables, cfg: ReportConfig) -> DataFrame:
    d = tables["daily_subscriptions"].where(date_in_window("base_date", cfg))
    return d.select(
        F.lit(SNAPSHOT_PATH).alias("path"),
        F.col("base_date").alias("date"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.col("id").alias("row_id"),
        F.col("profile_id").alias("user_id"),
        "contract_id", "plan_id",
        F.col("id").alias("subscription_id"),
        "validation_code",
        F.lit(None).cast("string").alias("action_id"),
        F.lit(None).cast("long").alias("company_ref"),
        F.col("status").alias("sub_status"),
    )


def _portal_branch(tables, cfg: ReportConfig) -> DataFrame:
    p = tables["portal_actions"].where(instant_in_window("base_date", cfg))
    return p.select(
        F.lit(PORTAL_PATH).alias("path"),
        local_date("base_date", cfg.zone).alias("date"),
        F.col("base_date").alias("ts"),
        F.col("action_id").alias("row_id"),
        "user_id",
        F.lit(None).cast("string").alias("contract_id"),
        F.lit(None).cast("string").alias("plan_id"),
        F.lit(None).cast("string").alias("subscription_id"),
        F.lit(None).cast("string").alias("validation_code"),
        "action_id",
        F.col("organization_id").alias("company_ref"),
        F.coalesce("user_id", "user_pseudo_id").alias("visitor"),
        "email", "scope", "role",
    )


def _charge_branch(tables, cfg: ReportConfig) -> DataFrame:
    c = tables["business_charges"].where(instant_in_window("charge_date", cfg))
    return c.select(
        F.lit(CHARGE_PATH).alias("path"),
        local_date("charge_date", cfg.zone).alias("date"),
        F.col("charge_date").alias("ts"),
        F.col("id").cast("string").alias("row_id"),
        F.lit(None).cast("string").alias("user_id"),
        "contract_id",
        F.lit(None).cast("string").alias("plan_id"),
        F.lit(None).cast("string").alias("subscription_id"),
        F.lit(None).cast("string").alias("validation_code"),
        F.lit(None).cast("string").alias("action_id"),
        F.col("company_id").alias("company_ref"),
        "charge_type",
        F.col("value").alias("amount"),
    )


def _fee_branch(tables, cfg: ReportConfig) -> DataFrame:
    f = tables["saas_monthly_fees"].where(date_in_window("base_month", cfg))
    return f.select(
        F.lit(FEE_PATH).alias("path"),
        F.col("base_month").alias("date"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.col("uuid").alias("row_id"),
        F.lit(None).cast("string").alias("user_id"),
        "contract_id",
        F.lit(None).cast("string").alias("plan_id"),
        F.lit(None).cast("string").alias("subscription_id"),
        F.lit(None).cast("string").alias("validation_code"),
        F.lit(None).cast("string").alias("action_id"),
        F.lit(None).cast("long").alias("company_ref"),
        F.col("monthly_fixed_fee").alias("amount"),
    )


def _code_branch(tables, cfg: ReportConfig) -> DataFrame:
    return tables["daily_validation_code"].where(date_in_window("base_date", cfg)).select(
        F.lit(CODE_PATH).alias("path"), F.col("base_date").alias("date"), F.col("code").alias("row_id"),
        "contract_id", "plan_id", F.col("code").alias("validation_code"), F.col("active").alias("code_active"))


def _answer_branch(tables, cfg: ReportConfig, kinds: Iterable[str]) -> DataFrame:
    events = tables["platform_events"].where(instant_in_window("day", cfg) & F.col("event_type").isin(list(kinds)))
    return events.select(
        F.col("event_type").alias("path"), local_date("day", cfg.zone).alias("date"), F.col("event_id").alias("row_id"),
        F.col("profile_id").alias("user_id"), "contract_id", "plan_id", "subscription_id", "validation_code")


def _component_branch(tables, cfg: ReportConfig) -> DataFrame:
    return tables["gmv_b2b_fixed"].where(date_in_window("base_month", cfg)).select(
        F.lit(COMPONENT_PATH).alias("path"), F.col("base_month").alias("date"), F.col("uuid").alias("row_id"),
        "contract_id", "component", "amount")


def _payment_branch(tables, cfg: ReportConfig) -> DataFrame:
    return tables["saas_fee_payments"].where(date_in_window("base_payment_date", cfg)).select(
        F.lit(PAYMENT_PATH).alias("path"), F.col("base_payment_date").alias("date"), "contract_id")


def wide_ledger(tables, cfg: ReportConfig, paths: Iterable[str] = LEDGER_PATHS,
                with_journey: bool = False) -> DataFrame:
    """The ledger with detail columns, restricted to ``paths``.

    ``with_journey`` adds ``journey_started`` to app-action rows. A row that is no start
    itself but has the local date, user and action id of one appears a second time, as
    started, so such a ledger is for distinct counts only.
    """
    paths = list(paths)
    unknown = set(paths) - set(REPORT_PATHS)
    if unknown:
        raise ValueError(f"unknown ledger paths: {sorted(unknown)}")
    branches = []
    if SESSION_PATH in paths:
        branches.append(_sessions_branch(tables, cfg))
    app_sources = [p for p in paths if p in APP_SOURCES]
    if app_sources:
        sources = None if len(app_sources) == len(APP_SOURCES) else app_sources
        branches.append(_app_branch(tables, cfg, sources, with_journey))
    if SNAPSHOT_PATH in paths:
        branches.append(_snapshot_branch(tables, cfg))
    if PORTAL_PATH in paths:
        branches.append(_portal_branch(tables, cfg))
    if CHARGE_PATH in paths:
        branches.append(_charge_branch(tables, cfg))
    if FEE_PATH in paths:
        branches.append(_fee_branch(tables, cfg))
    answers = [p for p in paths if p in ANSWER_PATHS]
    if answers:
        branches.append(_answer_branch(tables, cfg, answers))
    branches += [branch(tables, cfg) for path, branch in ((CODE_PATH, _code_branch), (COMPONENT_PATH, _component_branch),
                                                          (PAYMENT_PATH, _payment_branch)) if path in paths]
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    for name, typ in {**KEY_COLUMNS, **DETAIL_COLUMNS}.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(typ))
    return out


def activity_ledger(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """One row per fact row in the reporting window with path, date and conformed keys."""
    cfg = cfg or ReportConfig()
    return wide_ledger(tables, cfg).select(*LEDGER_COLUMNS)


def calendar_path_grid(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Every (date, path) slot of the window with its number of ledger rows, empty slots included.

    The slots (days of the window × paths) are generated from the parameters,
    so their number is bounded by the window length; ledger rows are counted
    per slot before the join.
    """
    cfg = cfg or ReportConfig()
    slots = (tables.spark.range(1)
             .select(F.explode(F.sequence(F.lit(cfg.window_start), F.lit(cfg.window_end))).alias("date"))
             .select("date", F.explode(F.array(*[F.lit(p) for p in LEDGER_PATHS])).alias("path")))
    counts = activity_ledger(tables, cfg).groupBy("date", "path").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (slots.join(counts, ["date", "path"], "left")
            .select("date", "path", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")))
