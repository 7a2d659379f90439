"""One row per id from extracts that deliver some rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_id(rows: DataFrame, key: str, columns: list[str], synced: str = "_synced_at") -> DataFrame:
    """``key`` and ``columns`` of each id's latest-synced row; ties go to the greatest values in column order."""
    return (rows.groupBy(key).agg(F.max(F.struct(synced, *columns)).alias("_latest"))
            .select(key, *(F.col("_latest")[name].alias(name) for name in columns)))
