"""Contract-level jobs: activity at month end, session-pack charges, billed-name reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import local_date, window_months
from ..operators.broadcast import broadcast_if_small

c = F.col


def in_force(day: Column, cfg: ReportConfig) -> Column:
    """Whether the row's contract runs on a local date: started by then, and not yet ended."""
    started = local_date("contract_start", cfg.zone) <= day
    going_on = c("contract_end").isNull() | (local_date("contract_end", cfg.zone) > day)
    return F.coalesce(started & going_on, F.lit(False))


def active_contracts_at_month_end(contracts: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Per month of the window and contract: is the contract running on the month's last day?

    Start and end are compared as local dates: active when the start is on or
    before the last day and the end (if any) after it; an unknown start is inactive.
    The months are attached to each contract row by a generator (no join).
    """
    cfg = cfg or ReportConfig()
    months = F.array(*[F.lit(m) for m in window_months(cfg)])
    rows = contracts.select(c("id").alias("contract_id"), "company_id", "contract_start", "contract_end",
                            F.explode(months).alias("_month"))
    return rows.select(F.date_format("_month", "yyyy-MM").alias("month"), "contract_id", "company_id",
                       in_force(F.last_day("_month"), cfg).alias("active"))


def pack_charge(charge_type: Column, contract_type: Column) -> Column:
    """A charge for a pack of sessions ('session_pack', 'session-pack') on a direct or coparticipation contract."""
    return charge_type.like("session_pack") & contract_type.isin("direct", "coparticipation")


def pack_charges(charges: DataFrame, contracts: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Business charges for session packs on direct or coparticipation contracts."""
    cfg = cfg or ReportConfig()
    kinds = contracts.select(c("id").alias("contract_id"), "contract_type")
    kinds = broadcast_if_small(kinds, cfg.broadcast_max_rows, max_bytes=cfg.broadcast_max_bytes)
    return (charges.join(kinds, "contract_id").where(pack_charge(c("charge_type"), c("contract_type")))
            .select("id", "contract_id", "value", local_date("charge_date", cfg.zone).alias("local_date")))


def _normalized(name):
    return F.lower(F.trim(name))


def company_name_reconciliation(fees: DataFrame, company: DataFrame) -> DataFrame:
    """Each distinct billed (company id, name) against the company register: 'exact',
    'normalized' (equal after trimming blanks and lower-casing), 'different' or 'missing'."""
    billed = fees.select("company_id", "company_name").distinct()
    reg = company.select(c("id").alias("company_id"), c("name").alias("register_name"))
    j = billed.join(reg, "company_id", "left")
    status = (F.when(c("register_name").isNull() | c("company_name").isNull(), "missing")
              .when(c("company_name") == c("register_name"), "exact")
              .when(_normalized(c("company_name")) == _normalized(c("register_name")), "normalized")
              .otherwise("different"))
    return j.select("company_id", "company_name", "register_name", status.alias("status"))
