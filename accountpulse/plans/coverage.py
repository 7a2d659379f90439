"""Which companies any source reaches in a month, and by how many rows of each kind."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import date_in_window, instant_in_window, local_date, month_label
from .attribution import attribute_companies
from .ledger import ANSWER_PATHS

c = F.col
GROUP = ("month", "company_id", "company_name")

# For each source: what its rows show, its column of time or date, and the company it names itself.
SOURCES = {
    "sessions": ("use", "day", "company_id"),
    "app_actions": ("use", "base_date", None),
    "platform_events": ("use", "day", None),
    "portal_actions": ("portal", "base_date", "organization_id"),
    "daily_subscriptions": ("access", "base_date", None),
    "daily_validation_code": ("access", "base_date", None),
    "saas_fee_payments": ("payment", "base_payment_date", None),
    "saas_monthly_fees": ("revenue", "base_month", None),
    "gmv_b2b_fixed": ("revenue", "base_month", None),
    "business_charges": ("revenue", "charge_date", "company_id"),
}
KINDS = ("use", "portal", "access", "payment", "revenue")


def source_counts(tables, cfg: ReportConfig, names: Iterable[str]) -> DataFrame:
    """(month, company, kind, n): rows of the named sources in the window, repeats included.

    Rows are counted per month and contract before any join, so only as many rows as there
    are contracts and months are attributed to companies.
    """

    def counted(name: str) -> DataFrame:
        kind, time, company = SOURCES[name]
        rows = tables[name]
        if name == "platform_events":
            rows = rows.where(c("event_type").isin(*ANSWER_PATHS))
        instant = rows.schema[time].dataType.typeName() == "timestamp"
        rows = rows.where(instant_in_window(time, cfg) if instant else date_in_window(time, cfg))
        own: Column = c(company).try_cast("long") if company else F.lit(None).cast("long")
        contract = c("contract_id") if "contract_id" in rows.columns else F.lit(None).cast("string")
        return rows.select(F.lit(kind).alias("kind"), month_label(local_date(time, cfg.zone) if instant else time).alias("month"),
                           contract.alias("contract_id"), own.alias("company_ref"))

    rows = reduce(DataFrame.unionByName, map(counted, names))
    per_contract = rows.groupBy("kind", "month", "contract_id", "company_ref").agg(F.count("*").alias("n"))
    return attribute_companies(per_contract, tables, cfg).select(*GROUP, "kind", "n")


def account_coverage_monthly(tables, cfg: ReportConfig | None = None) -> DataFrame:
    """Every company and month that any source reaches, with its rows of each kind.

    ``billed_unused`` marks companies that paid a fee in a month without a session, app
    action or answer.
    """
    counts = source_counts(tables, cfg or ReportConfig(), SOURCES)
    sums = [F.coalesce(F.sum(F.when(c("kind") == kind, c("n"))), F.lit(0)).alias(f"{kind}_rows") for kind in KINDS]
    return counts.groupBy(*GROUP).agg(*sums).withColumn("billed_unused", (c("payment_rows") > 0) & (c("use_rows") == 0))
