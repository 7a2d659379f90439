"""Attributing activity to customer accounts.

A fact row belongs to the company of its contract; failing that, to the portal
organisation, the business charge's company or the session's own company id
(a digit string, read as a long). Rows that reach no company, an unnamed
company or an internal/test account are dropped — they are not customer
activity.

Dimension tables are joined with a size-checked broadcast: below the bound
they are shipped to every task (no shuffle of the large fact side, so a hot
contract or account causes no skew); above it the join is a shuffle join and
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators.broadcast import broadcast_if_small, spread_null_key
from ..operators.latest import latest_per_id
from .ledger import LEDGER_COLUMNS, wide_ledger


def _dim(tables, name: str, df: DataFrame, cfg: ReportConfig) -> DataFrame:
    key = (id(tables), getattr(tables, "folder", None), name, tuple(df.columns))
    return broadcast_if_small(df, cfg.broadcast_max_rows, cache_key=key, max_bytes=cfg.broadcast_max_bytes)


def kept_accounts(company: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Companies the report keeps: a non-NULL name that is not an excluded name (exact match)."""
    cfg = cfg or ReportConfig()
    return (company.where(F.col("name").isNotNull() & ~F.col("name").isin(list(cfg.excluded_names)))
            .select("id", "name"))


def contract_dim(tables, cfg: ReportConfig) -> DataFrame:
    c = tables["contracts"].select(
        F.col("id").alias("_contract_key"), F.col("company_id").alias("_contract_company"),
        "contract_type", "contract_start", "contract_end")
    return _dim(tables, "contracts", c, cfg)


def company_dim(tables, cfg: ReportConfig) -> DataFrame:
    k = kept_accounts(tables["company"], cfg).select(F.col("id").alias("company_id"),
                                                    F.col("name").alias("company_name"))
    return _dim(tables, "company", k, cfg)


def plan_dim(tables, cfg: ReportConfig) -> DataFrame:
    p = tables["plans"].select(F.col("id").alias("_plan_key"), F.col("type").alias("plan_type"),
                               F.col("active").alias("plan_active"), "eligible_category",
                               F.col("price").alias("plan_price"), F.col("credits").alias("plan_credits"))
    return _dim(tables, "plans", p, cfg)


def attribute_companies(rows: DataFrame, tables, cfg: ReportConfig, contract_col: str = "contract_id",
                        ref_col: str | None = "company_ref") -> DataFrame:
    """Add ``company_id``, ``company_name`` and ``contract_type``; drop rows of no kept account."""
    spread = F.col("row_id") if "row_id" in rows.columns else F.monotonically_increasing_id()
    rows = rows.withColumn("_ck", spread_null_key(F.col(contract_col), spread))
    out = rows.join(contract_dim(tables, cfg), F.col("_ck") == F.col("_contract_key"), "left").drop("_ck")
    company = F.col("_contract_company")
    if ref_col is not None:
        company = F.coalesce(company, F.col(ref_col))
    out = out.withColumn("company_id", company).drop("_contract_key", "_contract_company")
    return out.join(company_dim(tables, cfg), "company_id", "inner")


def corp_flag(plan_type: Column, sub_status: Column, subscription_id: Column) -> Column:
    """Corporate subscription: a corporate plan and an active snapshot, or no snapshot but a subscription."""
    return F.coalesce(
        (plan_type == "corporate_subscription")
        & ((sub_status == "active") | (sub_status.isNull() & subscription_id.isNotNull())),
        F.lit(False))


def attribute_plans(rows: DataFrame, tables, cfg: ReportConfig) -> DataFrame:
    """Add plan attributes and the ``corp``, ``eligible`` and ``standard`` flags.

    A row is eligible if its plan is active and it is either corporate or the snapshot of an
    active access code.
    """
    spread = F.col("row_id") if "row_id" in rows.columns else F.monotonically_increasing_id()
    rows = rows.withColumn("_pk", spread_null_key(F.col("plan_id"), spread))
    out = (rows.join(plan_dim(tables, cfg), F.col("_pk") == F.col("_plan_key"), "left")
           .drop("_plan_key", "_pk"))
    if "sub_status" not in out.columns:
        out = out.withColumn("sub_status", F.lit(None).cast("string"))
    corp = corp_flag(F.col("plan_type"), F.col("sub_status"), F.col("subscription_id"))
    holds = corp | F.coalesce(F.col("code_active"), F.lit(False)) if "code_active" in out.columns else corp
    eligible = holds & F.coalesce(F.col("plan_active"), F.lit(False))
    standard = (eligible & F.coalesce(F.col("contract_type").isin("direct", "coparticipation"), F.lit(False))
                & F.coalesce(F.col("eligible_category") == "standard", F.lit(False)))
    return (out.withColumn("corp", corp).withColumn("eligible", eligible).withColumn("standard", standard))


def attributed_ledger(tables, cfg: ReportConfig, paths=None, with_journey: bool = False,
                      with_plans: bool = True) -> DataFrame:
    """The wide ledger restricted to kept accounts, with company, contract and plan attributes."""
    kw = {} if paths is None else {"paths": paths}
    led = wide_ledger(tables, cfg, with_journey=with_journey, **kw)
    out = attribute_companies(led, tables, cfg)
    if with_plans:
        out = attribute_plans(out, tables, cfg)
    return out


def account_attribution(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Each kept ledger row with its company, contract type, plan attributes, snapshot status,
    whether its user is a registered client, and the corporate-subscription flag."""
    cfg = cfg or ReportConfig()
    rows = attributed_ledger(tables, cfg)
    profiles = tables["profiles"].select(F.col("_id").alias("_client"), F.lit(True).alias("is_client"))
    rows = rows.withColumn("_uk", spread_null_key(F.col("user_id"), F.col("row_id")))
    rows = rows.join(_dim(tables, "profiles", profiles, cfg), F.col("_uk") == F.col("_client"), "left")
    return rows.select(
        "path", "date", "row_id", "user_id", "company_id", "company_name", "contract_type", "plan_type",
        "plan_active", "eligible_category", "sub_status",
        F.coalesce("is_client", F.lit(False)).alias("is_client"), "corp")


def contract_attribution(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Company of each distinct app action and session: via its contract, else (sessions) its own
    company id; ``kept`` says whether that company is a kept account."""
    cfg = cfg or ReportConfig()
    app = latest_per_id(tables["app_actions"], "action_id", ["contract_id"]).select(
        F.col("action_id").alias("row_id"), F.lit("app_actions").alias("table"), "contract_id",
        F.lit(None).cast("long").alias("company_ref"))
    ses = latest_per_id(tables["sessions"], "event_id", ["contract_id", "company_id"]).select(
        F.col("event_id").alias("row_id"), F.lit("sessions").alias("table"), "contract_id",
        F.col("company_id").try_cast("long").alias("company_ref"))
    rows = app.unionByName(ses).where(F.col("row_id").isNotNull())
    rows = rows.withColumn("_ck", spread_null_key(F.col("contract_id"), F.col("row_id")))
    rows = rows.join(contract_dim(tables, cfg), F.col("_ck") == F.col("_contract_key"), "left").drop("_ck")
    rows = rows.withColumn("company_id", F.coalesce("_contract_company", "company_ref"))
    kept = company_dim(tables, cfg).select(F.col("company_id").cast("string").alias("_kept_key"),
                                           F.lit(True).alias("kept"))
    rows = rows.withColumn("_kk", spread_null_key(F.col("company_id"), F.col("row_id")))
    return (rows.join(kept, F.col("_kk") == F.col("_kept_key"), "left")
            .select("row_id", "table", "company_id", F.coalesce("kept", F.lit(False)).alias("kept")))


__all__ = ["kept_accounts", "attribute_companies", "attribute_plans", "attributed_ledger",
           "account_attribution", "contract_attribution", "corp_flag", "LEDGER_COLUMNS"]
