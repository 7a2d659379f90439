"""Employer-portal usage by HR admins and managers (vendor staff excluded)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.timefns import local_date
from ..operators.identities import linked_groups
from ..operators.rollup import DistinctCount, Entity, distinct_rollup

c = F.col


def is_external(email, staff_pattern: str):
    """Not vendor staff: the lower-cased email lacks the staff pattern; a NULL email is external."""
    return ~F.coalesce(F.lower(email).contains(staff_pattern.lower()), F.lit(False))


def external_portal_visitors(portal: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct external visitors (user id, else device id) and distinct actions per
    organisation and local day, for days with external use."""
    cfg = cfg or ReportConfig()
    rows = portal.select(
        "organization_id", local_date("base_date", cfg.zone).alias("local_date"), "action_id",
        F.coalesce("user_id", "user_pseudo_id").alias("visitor"),
        is_external(c("email"), cfg.staff_pattern).alias("external"))
    out = distinct_rollup(
        rows, ["organization_id", "local_date"],
        [Entity("visitor", c("visitor")), Entity("action", c("action_id"))],
        [DistinctCount("visitors", "visitor", c("external")), DistinctCount("actions", "action")])
    return out.where(c("visitors") > 0).select("organization_id", "local_date", "visitors", "actions")


def portal_visitor_identities(portal: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Which external visitors are the same person: those who share a device or an email address,
    directly or through others, at whatever company.

    ``person`` is the least visitor of the group. Addresses compare without case and
    surrounding blanks; an empty one links nobody.
    """
    cfg = cfg or ReportConfig()
    address = F.trim(F.lower("email"))
    keys = F.array(F.struct(F.lit("device").alias("kind"), c("user_pseudo_id").alias("value")),
                   F.struct(F.lit("email").alias("kind"), F.when(address != "", address).alias("value")))
    links = (portal.where(is_external(c("email"), cfg.staff_pattern))
             .select(F.coalesce("user_id", "user_pseudo_id").alias("member"), F.inline(keys)).distinct()
             .select("member", F.when(c("value").isNotNull(), F.struct("kind", "value")).alias("key")))
    groups = linked_groups(links)
    sizes = groups.groupBy("group").agg(F.count("*").alias("visitors"))
    return groups.join(sizes, "group").select(c("member").alias("visitor"), c("group").alias("person"), "visitors")
