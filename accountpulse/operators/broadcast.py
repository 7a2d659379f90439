"""Broadcast a join side only when its size is proven small.

Dimension tables (companies, contracts, plans) are small in most deployments
but grow with the business. Shipping one whole to every task is only safe
below a bound, so the bound is checked before the hint is given: one aggregation
counts the rows and adds up their bytes — measured lengths for strings and
binaries, type widths for the rest — and moves one partial sum per task.
Above either bound the join stays a shuffle join, and adaptive execution may
still convert it at runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of a broadcast side that every task may hold: the side is kept as a hash table
# on each executor, so this is a small share of executor memory.
DEFAULT_MAX_BYTES = 256 * 1024 * 1024

# Decisions already proven, keyed by what determines them: the plan (its semantic hash) and
# the files it reads with their lengths and times of change. A new extract, or a table
# written again in its old place, is checked again.
_checked: dict[tuple, bool] = {}


def _data_key(df: DataFrame) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    stamps = []
    for file in sorted(files):
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((file, status.getLen(), status.getModificationTime()))
    return df.semanticHash(), tuple(stamps)


def _value_bytes(field: T.StructField) -> Column:
    col = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8)
    if isinstance(t, T.DecimalType):
        return F.lit(16)
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return F.lit(1)
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
        return F.lit(4)
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))
    return F.lit(8)


def is_small(df: DataFrame, max_rows: int, cache_key: tuple | None = None,
             max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and at most ``max_bytes`` bytes of values."""
    data = _data_key(df)
    base = data if data is not None else cache_key
    key = None if base is None else (*base, max_rows, max_bytes)
    if key is not None and key in _checked:
        return _checked[key]
    width = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0)) if df.schema.fields else F.lit(0)
    rows, size = (df.select(width.cast("long").alias("_w"))
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum("_w"), F.lit(0))).first())
    small = rows <= max_rows and size <= max_bytes
    if key is not None:
        _checked[key] = small
    return small


def broadcast_if_small(df: DataFrame, max_rows: int, cache_key: tuple | None = None,
                       max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` is proven to be within both bounds, else ``df``."""
    return F.broadcast(df) if is_small(df, max_rows, cache_key, max_bytes) else df


def spread_null_key(key, row_key) -> "F.Column":
    """A join key that equals ``key`` when it is set and otherwise a per-row value no real key can have.

    In a shuffle join every row with a NULL key hashes to the same partition; rows
    that cannot match anyway are spread by their own id instead (the NUL prefix
    keeps them from matching a dimension key).
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), row_key.cast("string")))
