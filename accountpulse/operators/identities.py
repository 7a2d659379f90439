"""Groups of members that share a key, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _followed(parents: DataFrame) -> DataFrame:
    """(group, parent) with every parent replaced by the last one of its chain."""
    while True:
        onward = parents.select(F.col("group").alias("parent"), F.col("parent").alias("last"))
        jumped = parents.join(onward, "parent", "left").select("group", F.coalesce("last", "parent").alias("parent"),
                                                               F.col("last").isNotNull().alias("moved")).checkpoint()
        parents = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return parents


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, group) for every member of (member, key) rows; the group is its least member.

    In each round every group joins the least group it shares a key with, and chains of such
    steps are followed to their end. At least half of the groups that have neighbours vanish
    each time, so the rounds grow with the logarithm of the longest chain. Groups shrink to
    one row for each key they hold; a key that very many hold is reduced before it is joined.
    NULL keys link nobody.
    """
    ensure_checkpoint_dir(links.sparkSession)
    groups = links.select("member", F.col("member").alias("group")).where("member IS NOT NULL").distinct().checkpoint()
    held = links.select(F.col("member").alias("group"), "key").dropna().distinct().checkpoint()
    while True:
        shared = held.groupBy("key").agg(F.min("group").alias("least"), F.count("*").alias("n")).where("n > 1").checkpoint()
        parents = (held.join(shared, "key").groupBy("group").agg(F.min("least").alias("parent"))
                   .where("parent < group").checkpoint())
        if parents.isEmpty():
            return groups
        parents = _followed(parents)
        held = held.join(parents, "group", "left").select(F.coalesce("parent", "group").alias("group"), "key").distinct().checkpoint()
        groups = groups.join(parents, "group", "left").select("member", F.coalesce("parent", "group").alias("group")).checkpoint()
