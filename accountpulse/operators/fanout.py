"""Sums that stay correct when joins or repeated extracts replicate rows.

After a one-to-many join, a session's price appears once per matching row; a
plain ``SUM`` counts it that many times. ``fanout_safe_sum`` counts each
primary key once: rows are first collapsed to one value per (group, key) —
a partial, map-side aggregation that also spreads a hot group over many
tasks because the key is part of the shuffle key — and only then summed per
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import col


def fanout_safe_sum(df: DataFrame, keys: Sequence[str], pk, value, where: Column | None = None,
                    name: str = "total", scale: int = 6) -> DataFrame:
    """Sum ``value`` per ``keys``, counting each primary key ``pk`` once.

    Rows with a NULL key are dropped; a NULL value adds nothing; a group whose
    rows all fail ``where`` still appears, with 0. Values are rounded to
    ``scale`` decimals before they are added. If one key carries two different
    values (invalid input), the larger is taken.
    """
    keys = list(keys)
    v = col(value)
    if where is not None:
        v = F.when(where, v)
    v = F.round(v.cast(f"decimal(18,{scale})"), scale)
    per_key = (df.where(col(pk).isNotNull())
               .groupBy(*keys, col(pk).alias("_pk"))
               .agg(F.max(v).alias("_v")))
    return (per_key.groupBy(*keys)
            .agg(F.coalesce(F.sum("_v"), F.lit(0).cast(f"decimal(28,{scale})")).alias(name)))
