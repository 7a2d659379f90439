"""Drop the rows of a large table that cannot match a smaller one, before anything is shuffled.

The keys are hashed into a bitmap whose size is fixed, so it can go to every task however
many keys there are. Few rows pass it by chance, and an exact join removes those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the whole bitmap: 16 MB, in pieces of 32,768 bits.
BITS = 1 << 27


def _slot(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITS)) + 1


def likely_rows(rows: DataFrame, keys: DataFrame, columns: Sequence[str], max_rows: int) -> DataFrame:
    """The rows whose ``columns`` occur in ``keys``, and a few others; NULL matches nothing.

    ``max_rows`` is the largest table that may go to every task. If it forbids the bitmap's
    4,096 pieces, all rows with a key are returned.
    """
    rows = rows.dropna(subset=list(columns))
    if max_rows < BITS // 32_768:
        return rows
    slot = _slot(columns)
    bitmap = (keys.dropna(subset=list(columns)).groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_bits"))


def rows_with_key(rows: DataFrame, keys: DataFrame, columns: Sequence[str], max_rows: int) -> DataFrame:
    """The rows whose ``columns`` occur in ``keys``, each once; NULL matches nothing."""
    return likely_rows(rows, keys, columns, max_rows).join(keys.select(*columns), list(columns), "left_semi")
