"""Incremental, restartable loads of newly synced rows.

Rows arrive in batches ordered by ``_synced_at``. After each batch the job
writes its output and then a progress marker (the batch number and the last
``_synced_at`` it covered) with Spark's commit protocol, so a marker exists
only for fully written output. A restarted job reads the newest marker and
continues with the rows synced after it: no batch is lost, and a batch whose
marker was never written is simply done again (its output folder is
overwritten, so nothing is doubled).

Every batch reads the previous state back from storage, which also keeps the
lineage of a long run short.

The upsert target is split by a partition expression (for sessions, the month of
the session), and a batch rewrites only the partitions it touches, so the cost
of a batch follows the batch and the months it reaches, not the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

c = F.col
# The sync time is kept as ISO-8601 text with microseconds, so a resumed run compares exact values.
# An upsert marker also maps every partition holding rows to the batch that last wrote it, so a
# restart reads only the newest marker, whose size is bounded by the number of partitions.
PROGRESS_SCHEMA = StructType([StructField("batch", LongType()), StructField("last_synced_at", StringType()),
                              StructField("versions", MapType(StringType(), LongType()))])
PART = "_part"


def _newest_marker(spark: SparkSession, target: str):
    try:
        rows = (spark.read.schema(PROGRESS_SCHEMA).json(os.path.join(target, "_progress"))
                .orderBy(F.desc("batch")).limit(1).collect())
    except AnalysisException:
        return None
    return rows[0] if rows else None


def read_progress(spark: SparkSession, target: str) -> tuple[int, dt.datetime] | None:
    """The newest committed (batch, last synced time) of ``target``, or None before the first batch."""
    row = _newest_marker(spark, target)
    return (row["batch"], dt.datetime.fromisoformat(row["last_synced_at"])) if row else None


def write_progress(spark: SparkSession, target: str, batch: int, last: dt.datetime,
                   versions: dict[str, int] | None = None) -> None:
    marker = spark.createDataFrame([(batch, last.isoformat(), versions)], PROGRESS_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(os.path.join(target, "_progress", f"n={batch}"))


def current_versions(spark: SparkSession, target: str) -> dict[str, int]:
    """Partition value -> the committed batch whose output holds its current rows (partitions a
    later batch emptied are absent), from the newest marker."""
    row = _newest_marker(spark, target)
    return dict(row["versions"] or {}) if row else {}


def _part_path(target: str, batch: int, part: str) -> str:
    return os.path.join(target, f"v={batch}", f"{PART}={part}")


def read_parts(spark: SparkSession, target: str, schema: StructType, versions: dict[str, int],
                parts: Iterable[str] | None = None) -> DataFrame:
    """The stored rows of ``parts`` (all partitions when None), each from its current version."""
    chosen = sorted(versions) if parts is None else sorted(set(parts) & set(versions))
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_part_path(target, versions[p], p) for p in chosen])


def _written_parts(spark: SparkSession, folder: str, schema: StructType) -> list[str]:
    """Partition values that received files in ``folder`` (from its file listing; no data is read)."""
    files = spark.read.schema(schema).parquet(folder).inputFiles()
    found = set()
    for f in files:
        for piece in f.split("/"):
            if piece.startswith(f"{PART}="):
                found.add(unquote(piece[len(PART) + 1:]))
    return sorted(found)


def sync_bounds(source: DataFrame, n_batches: int, order: str = "_synced_at") -> list[dt.datetime]:
    """Upper bounds of ``n_batches`` equal-width ranges of ``order`` (the last is its maximum)."""
    lo, hi = source.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return []
    step = (hi - lo) / n_batches
    return [lo + step * (i + 1) for i in range(n_batches - 1)] + [hi]


def _batches(source: DataFrame, bounds: Sequence[dt.datetime], start: dt.datetime | None, order: str):
    last = start
    for upper in bounds:
        if last is not None and upper <= last:
            continue
        cond = c(order) <= F.lit(upper)
        if last is not None:
            cond = cond & (c(order) > F.lit(last))
        yield upper, source.where(cond)
        last = upper


def merge_parts(spark: SparkSession, incoming: DataFrame, target: str, key: str, n: int, versions: dict[str, int],
                order: str = "_synced_at", part: Column | None = None, moving: bool = True) -> tuple[list[str], dict[str, int]]:
    """Merge a batch into the table stored in ``target``, as batch ``n``; returns the partitions it
    reached and the new versions.

    Only reached partitions are rewritten: those of the batch's rows and, if rows with a key
    can be ``moving`` between partitions, those that already hold one of its keys. To find
    these, the key column of the whole table is read.
    """
    cols, schema = incoming.columns, incoming.schema
    part = F.lit("all") if part is None else F.coalesce(part.cast("string"), F.lit("none"))
    incoming = incoming.select(*cols, part.alias(PART), F.lit(1).alias("_new"))
    reached = incoming.select(PART)
    if moving:
        stored_all = read_parts(spark, target, schema, versions).select(*cols, part.alias(PART))
        reached = reached.union(stored_all.select(key, PART).join(incoming.select(key).distinct(), key, "left_semi").select(PART))
    # A set of partition values, not of rows.
    touched = sorted(r[0] for r in reached.distinct().collect())
    stored = read_parts(spark, target, schema, versions, touched).select(*cols, F.lit(0).alias("_new"))
    merged = (stored.unionByName(incoming.drop(PART))
              .groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(c(order), c("_new"))).alias("_row"))
              .select("_row.*").withColumn(PART, part))
    return touched, write_parts(spark, merged, schema, target, n, versions, touched)


def write_parts(spark: SparkSession, rows: DataFrame, schema: StructType, target: str, n: int, versions: dict[str, int],
                touched: Iterable[str]) -> dict[str, int]:
    """Write ``rows`` as version ``n`` of the ``touched`` partitions and return the new versions."""
    folder = os.path.join(target, f"v={n}")
    rows.write.mode("overwrite").partitionBy(PART).parquet(folder)
    kept = {p: v for p, v in versions.items() if p not in set(touched)}
    return kept | {p: n for p in _written_parts(spark, folder, schema)}


def upsert_by_key(spark: SparkSession, source: DataFrame, target: str, key: str, bounds: Sequence[dt.datetime],
                  order: str = "_synced_at", after_batch: Callable[[int], None] | None = None,
                  part: Column | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` batch by batch: per ``key``, a row replaces the stored one
    when its ``order`` value is greater or equal (ties between new rows: any).

    The table is stored split by ``part`` (an expression of a row giving a path-safe
    string, e.g. its month; one partition when None). Batch ``n`` rewrites only the
    partitions it touches — those of its own rows and those that already hold one of its
    keys, so a key whose row moves to another partition is removed from the old one —
    into ``v=<n>/_part=<value>``, then commits a marker naming them. The current table
    is, per partition, the newest committed version.
    """
    progress = read_progress(spark, target)
    n, last = progress if progress else (0, None)
    versions = current_versions(spark, target)
    for upper, batch in _batches(source.where(c(key).isNotNull()), bounds, last, order):
        n += 1
        _, versions = merge_parts(spark, batch, target, key, n, versions, order, part)
        write_progress(spark, target, n, upper, versions)
        if after_batch:
            after_batch(n)
    return read_parts(spark, target, source.schema, versions)


def append_new_keys(spark: SparkSession, source: DataFrame, target: str, key: str, bounds: Sequence[dt.datetime],
                    order: str = "_synced_at", after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Insert-only merge: each batch appends the rows whose ``key`` is not stored yet (first
    arrival wins; within a batch the row with the greatest ``order``).

    Batch ``n`` is written to ``data/n=<n>``; only folders up to the newest marker belong
    to the table.
    """
    cols = source.columns
    data = os.path.join(target, "data")
    progress = read_progress(spark, target)
    n, last = progress if progress else (0, None)

    def stored(upto: int) -> DataFrame | None:
        if upto == 0:
            return None
        return spark.read.parquet(data).where(c("n") <= upto).drop("n")

    for upper, batch in _batches(source.where(c(key).isNotNull()), bounds, last, order):
        winners = (batch.groupBy(key).agg(F.max_by(F.struct(*cols), c(order)).alias("_row")).select("_row.*"))
        before = stored(n)
        if before is not None:
            winners = winners.join(before.select(key), key, "left_anti")
        n += 1
        winners.write.mode("overwrite").parquet(os.path.join(data, f"n={n}"))
        write_progress(spark, target, n, upper)
        if after_batch:
            after_batch(n)
    out = stored(n)
    return out if out is not None else spark.createDataFrame([], source.schema)
