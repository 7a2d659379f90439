"""Sharding over fixed virtual slots.

Rows are hashed into a fixed number of slots, far more than there will ever be shards. A
small versioned map says which shard holds each slot. Balancing only edits that map by the
bytes in each slot, so rows move slot by slot and every other row stays where it is.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountpulse.llm.storage import new_folder, stored

SLOTS = 4096


@dataclass
class SlotMap:
    """The shard of every virtual slot, under a version number."""

    version: int
    shard_of: list[int]


def slot_of(key: str, instead: str, slots: int = SLOTS) -> Column:
    """A row's virtual slot by its key; rows without a key are spread by another column."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(instead).cast("string"))), F.lit(slots))


def slot_totals(rows: DataFrame, size: str = "size", slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Rows and bytes in each slot of a table with ``virtual_slot``; one driver row per slot."""
    counts, sizes = [0] * slots, [0] * slots
    for slot, n, total in rows.groupBy("virtual_slot").agg(F.count("*"), F.sum(size)).collect():
        counts[slot], sizes[slot] = n, total or 0
    return counts, sizes


def first_map(sizes: list[int], shards: int) -> SlotMap:
    """Give the largest slots first, each to the shard with the fewest bytes so far."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    load = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        total, shard = load[0]
        shard_of[slot] = shard
        heapq.heapreplace(load, (total + sizes[slot], shard))
    return SlotMap(1, shard_of)


def rebalanced(old: SlotMap, sizes: list[int], shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next version: move slots from the fullest to the emptiest shard until all are near the mean.

    Slots of shards that no longer exist move first. A slot moves only if that narrows the
    gap between the two shards, so few rows travel.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    shard_of = list(old.shard_of)
    load, held = [0] * shards, [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += sizes[slot]
            held[shard].append(slot)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        shard_of[slot] = to
        load[to] += sizes[slot]
        held[to].append(slot)

    for slot in sorted(homeless, key=lambda s: -sizes[s]):
        move(slot, min(range(shards), key=load.__getitem__))
    slack = tolerance * sum(sizes) / shards
    for _ in range(len(sizes)):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        fitting = [s for s in held[high] if 0 < sizes[s] < gap]
        if gap <= slack or not fitting:
            break
        slot = min(fitting, key=lambda s: abs(gap / 2 - sizes[s]))
        held[high].remove(slot)
        load[high] -= sizes[slot]
        move(slot, low)
    return SlotMap(old.version + 1, shard_of)


def save_map(spark: SparkSession, slots: SlotMap, folder: str) -> None:
    """Store a version beside the earlier ones; a version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(slots.shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={slots.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """Read one version of the map, by default the newest."""
    rows = spark.read.parquet(folder)
    version = version or rows.agg(F.max("version")).first()[0]
    found = rows.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return SlotMap(version, [r["shard"] for r in found])


def with_shard(rows: DataFrame, slots: SlotMap) -> DataFrame:
    """Add ``shard`` to rows that have a ``virtual_slot``; the map is a constant of one entry per slot."""
    return rows.withColumn("shard", F.element_at(F.lit(slots.shard_of), F.col("virtual_slot").cast("int") + 1))


def placed(rows: DataFrame, slots: SlotMap, counts: list[int], order: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps: slots in order, ``order`` within a slot.

    Only the rows of one virtual slot are sorted together.
    """
    begins, filled = [0] * len(counts), {}
    for slot, shard in enumerate(slots.shard_of):
        begins[slot] = filled.get(shard, 0)
        filled[shard] = begins[slot] + counts[slot]
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(order))
    begin = F.element_at(F.lit(begins), F.col("virtual_slot").cast("int") + 1)
    return with_shard(rows, slots).withColumn("slot", (begin + within - 1).cast("long"))


def write_shards(docs: DataFrame, slots: SlotMap, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write whole rows, one folder per shard and several files in each."""
    rows = docs.withColumn("virtual_slot", slot_of(key, text, len(slots.shard_of)))
    with_shard(rows, slots).repartition("shard", "virtual_slot").write.partitionBy("shard").parquet(folder)


def next_map(spark: SparkSession, sizes: list[int], shards: int, folder: str) -> SlotMap:
    """Store a new version of the map in ``folder``: the newest one edited for these sizes, or the first."""
    try:
        slots = rebalanced(load_map(spark, folder), sizes, shards)
    except AnalysisException:  # nothing is stored there yet
        slots = first_map(sizes, shards)
    save_map(spark, slots, folder)
    return slots


def document_shards(spark: SparkSession, folder: str, shards: int = 16, maps: str | None = None) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes.

    ``maps`` names the folder of the slot map. If it holds one from an earlier run, only the
    slots that its shards must give up are moved. Without a folder the map is new.
    A NULL text counts as empty. The texts are read once; what follows works on one short
    row per document.
    """
    body = F.coalesce("text", F.lit(""))
    rows = stored(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        slot_of("doc_id", "text").cast("int").alias("virtual_slot")), "shard-rows")
    counts, sizes = slot_totals(rows)
    slots = next_map(spark, sizes, shards, maps or new_folder(spark, "slot-map"))
    return placed(rows, slots, counts, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
