"""The latest state known at each row's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, history: DataFrame, key: str, date: str, name: str) -> DataFrame:
    """Add to each row, as struct ``name``, the latest row of ``history`` with its ``key`` on or before its ``date``.

    ``history`` has one row for each key and date. Both tables are shuffled once by key and
    read in order, so a row never meets more than one state. Rows without a key get NULL and
    are not shuffled.
    """
    states = history.where(F.col(key).isNotNull()).select(key, date, F.struct(*history.columns).alias(name))
    asked = rows.where(F.col(key).isNotNull()).select(key, date, F.struct(*rows.columns).alias("_asked"))
    so_far = Window.partitionBy(key).orderBy(date, F.col("_asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (states.unionByName(asked, allowMissingColumns=True)
             .withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where(F.col("_asked").isNotNull()))
    return found.select("_asked.*", name).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
