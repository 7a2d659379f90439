"""Exact Jaccard join of documents by their word shingles.

Shingles are hashed into the segments of a partition of the universe. Two sets that differ
in at most H shingles agree on one of H + 1 segments, or differ in at most one shingle on a
segment that also has the sets with one shingle left out. So sets that share none of these
signatures are not similar, and the others are compared exactly.

* Sets are partitioned by size band, which bounds H. A set also takes part in lower bands
  that hold possible partners.
* For each band the cheapest mix of plain and one-deletion segments is chosen. It has a
  surplus, so that a set can leave out its most common signatures.
* Documents with equal shingle sets count as one set. All sets that share a signature are
  first compared with the most typical of them, then those not linked to the same one with
  each other, if their parities allow it.
* That gives the groups. Links are then counted between all distinct sets of a group, a block
  of sets against another at a time, so that no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountpulse.llm.components import components
from accountpulse.llm.storage import stored
from accountpulse.llm.words import mix, text_blocks, window_hashes, word_hashes, word_spans

BAND_GROWTH = 1.6
# A signature that more sets have is common.
COMMON = 64
# What comparing two sets costs, in signatures.
COMPARISON = 20
# Sets, and shingles in all, that a block has on average at most, and shingles compared at once.
BLOCK_SETS = 1 << 10
BLOCK_SHINGLES = 1 << 19
COMPARED = 1 << 12
PARITIES = [f"odd{i}" for i in range(8)]


@dataclass(frozen=True)
class Band:
    """Sizes below ``stop``, cut into ``segments``; the first ``deletions`` also leave out one shingle each."""

    number: int
    start: int
    stop: int
    segments: int
    deletions: int
    surplus: int


def _allocation(differing: int, size: int) -> tuple[int, int, int]:
    """The cheapest (segments, deletions, surplus) for sets of ``size`` that differ in ``differing`` shingles."""
    def cost(deletions: int, segments: int) -> float:
        share = size / segments
        return segments + deletions * share + COMPARISON * segments * 0.6 ** (1.25 * share)

    spare = 0 if differing < 2 else 1 + differing // 8
    needed = differing + 1 + spare
    options = [(cost(d, d + max(0, needed - 2 * d)), d) for d in range(min(8, ceil(needed / 2)) + 1)]
    deletions = min(options)[1]
    segments = deletions + max(0, needed - 2 * deletions)
    return segments, deletions, segments + deletions - differing - 1


def bands(percent: int, largest: int = 1 << 40) -> tuple[Band, ...]:
    """Size bands up to the largest set."""
    found, start = [], 1
    while start <= largest:
        stop = max(start + 1, int(start * BAND_GROWTH))
        differing = (100 - percent) * (stop - 1) // percent
        found.append(Band(len(found), start, stop, *_allocation(differing, stop - 1)) if differing else
                     Band(len(found), start, stop, 0, 0, 0))
        start = stop
    return tuple(found)


def signatures(shingles: np.ndarray, percent: int, table: tuple[Band, ...]) -> np.ndarray:
    """Signatures of one sorted set. The lowest seven bits hold the band and whether the segment has deletions."""
    size, out = len(shingles), []
    spread = mix(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
    for band in table:
        if band.start > size:
            break
        if not band.segments or 100 * (band.stop - 1) < percent * size:
            continue
        edges = (np.arange(1, band.segments, dtype=np.uint64) << np.uint64(32)) // np.uint64(band.segments)
        at = np.concatenate([[0], np.searchsorted(shingles, edges << np.uint64(32)), [size]])
        whole = sums[at[1:]] - sums[at[:-1]]
        segment = np.arange(band.segments, dtype=np.uint64)
        part = np.repeat(segment[:band.deletions], np.diff(at[:band.deletions + 1]))
        without = whole[part.astype(np.int64)] - spread[:len(part)]
        where = np.concatenate([segment, part])
        found = mix(mix(np.concatenate([whole, without])) + where * np.uint64(128) + np.uint64(band.number))
        mark = np.uint64(band.number * 2) + (where < band.deletions).astype(np.uint64)
        out.append((found & ~np.uint64(127)) | mark)
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each 512th of the hash range is odd, as eight integers.

    A shingle in only one of two sets changes one bit, so two sets differ in at least as
    many shingles as bits.
    """
    odd = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def fine_parities(shingles: np.ndarray) -> bytes:
    """The same for at least twice as many parts as shingles, by the lowest bits of the hashes."""
    parts = max(512, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_match(a: bytes, b: bytes, sizes: int, percent: int) -> bool:
    """False only if the fine parities differ in more bits than similar sets of ``sizes`` shingles in all can."""
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (a, b)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return (100 + percent) * int(np.bitwise_count(a ^ b).sum()) <= (100 - percent) * sizes


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each row's distinct shingles in order."""
    for rows, body, at in text_blocks(batches):
        starts, first = word_spans(body, at)
        hashes, begin, _ = window_hashes(word_hashes(body, starts, True), first, size)
        yield rows, [np.unique(hashes[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]


def _name(shingles: np.ndarray, salt: int) -> int:
    """A 64-bit name of a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(salt)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def shingle_profiles(docs: DataFrame, size: int) -> DataFrame:
    """(key, n, name, check, odd) and the PARITIES of every text; texts without words have n = 0."""
    kind = docs.schema["key"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([
                rows.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_name(s, 0) for s in sets], pa.int64()), pa.array([_name(s, 77) for s in sets], pa.int64()),
                pa.array([fine_parities(s) for s in sets], pa.binary()),
                *map(pa.array, np.stack([parities(s) for s in sets], axis=1))],
                names=["key", "n", "name", "check", "odd", *PARITIES])

    return docs.mapInArrow(profile, f"key {kind}, n long, name long, check long, odd binary, "
                           + ", ".join(f"{p} long" for p in PARITIES))


def set_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(signature, name) of every distinct set in a task, so copies add one row per task."""

    table = bands(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _sets(batches, size):
            found, names = [], []
            for shingles in sets:
                if len(shingles) and (name := _name(shingles, 0)) not in seen:
                    seen.add(name)
                    found.append(signatures(shingles, percent, table))
                    names.append(name)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.repeat(np.array(names, np.int64), [len(f) for f in found]))], names=["signature", "name"])

    return docs.select("text").mapInArrow(sign, "signature long, name long")


def shared_signatures(signed: DataFrame, percent: int) -> DataFrame:
    """(signature, name, least, sets) for signatures of several sets, ``least`` being the first of them.

    A set leaves out its common signatures of a band if they weigh no more than the surplus:
    it then shares another one with every similar set.
    """
    same = Window.partitionBy("signature")
    shared = stored(signed.select("*", F.min("name").over(same).alias("least"), F.max("name").over(same).alias("most"),
                                  F.count("*").over(same).alias("sets")).where("least <> most").drop("most"), "signatures")
    band = F.shiftright("signature", 1).bitwiseAND(F.lit(63)).cast("int")
    weight = 1 + F.col("signature").bitwiseAND(F.lit(1))
    surplus = F.lit([b.surplus for b in bands(percent)])
    common = shared.where(F.col("sets") > COMMON).withColumn("band", band)
    spared = (common.groupBy("name", "band").agg(F.sum(weight).alias("weight"))
              .where(F.col("weight") <= F.get(surplus, F.col("band"))))
    return shared.where(F.col("sets") <= COMMON).unionByName(common.join(spared, ["name", "band"], "left_anti").drop("band"))


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two sets, with their columns behind the prefixes ``x`` and ``y``, can be similar by size and parities."""
    differing = sum((F.bit_count(F.col(f"{x}_{p}").bitwiseXOR(F.col(f"{y}_{p}"))) for p in PARITIES), F.lit(0))
    return ((F.least(f"{x}_n", f"{y}_n") * 100 >= F.greatest(f"{x}_n", f"{y}_n") * percent)
            & ((100 + percent) * differing <= (100 - percent) * (F.col(f"{x}_n") + F.col(f"{y}_n"))))


def _prefixed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(f"{prefix}_{c}") for c in rows.columns))


def _linked(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) whose sets are similar: sifted by fine parities, then compared exactly."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("a_odd", "b_odd", "sizes")]
            fits = [may_match(*row, percent) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    a, b = (profiles.select(F.col("key").alias(c), F.col("odd").alias(f"{c}_odd"), F.col("n").alias(f"{c}_n")) for c in "ab")
    pairs = stored(pairs.join(a, "a").join(b, "b").select("a", "b", "a_odd", "b_odd", (F.col("a_n") + F.col("b_n")).alias("sizes"))
                   .mapInArrow(sift, pairs.schema), "pairs")
    sets = list_sets(docs, pairs, size)
    a, b = (sets.select(F.col("key").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    similar = 100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")


def list_sets(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(key, shingles) of the documents that occur in the pairs (a, b)."""
    kind = docs.schema["key"].dataType.simpleString()

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, size):
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("key"), lists], names=["key", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    return stored(docs.join(wanted, "key", "left_semi").mapInArrow(list_shingles, f"key {kind}, shingles array<long>"), "sets")


def linked_copies(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set the copies of the other sets it is similar to, between the rows ``left`` and ``right``.

    The two are the same rows or have none in common.
    """
    size = np.array([len(s) for s in sets])
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses[code] > 1
    owner, code = np.repeat(np.arange(len(sets)), size)[several], (np.cumsum(uses > 1) - 1)[code[several]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(left), len(right)))
    for begin in range(0, int(code[-1]) + 1 if len(code) else 0, COMPARED):
        part = slice(*np.searchsorted(code, [begin, begin + COMPARED]))
        has = np.zeros((len(sets), int(code[part][-1]) - begin + 1), np.float32)
        has[owner[part], code[part] - begin] = 1
        shared += has[left] @ has[right].T
    linked = 100 * shared >= percent * (size[left][:, None] + size[right] - shared)
    out = np.zeros(len(sets), np.int64)
    if np.array_equal(left, right):
        np.fill_diagonal(linked, False)
    else:
        out[right] = copies[left] @ linked
    out[left] = linked @ copies[right]
    return out


def count_links(sets: DataFrame, percent: int) -> DataFrame:
    """(key, links) of distinct sets (key, component, n, copies, shingles): the copies of all sets similar to each."""
    kind = sets.schema["key"].dataType.simpleString()

    def count(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        block, low, high = (group.column(c).to_numpy() for c in ("block", "low", "high"))
        shingles = [s.values.to_numpy() for s in group.column("shingles")]
        links = linked_copies(shingles, group.column("copies").to_numpy(), np.flatnonzero(block == low), np.flatnonzero(block == high), percent)
        return pa.table({"key": group.column("key"), "links": links})

    blocks = sets.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = sets.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    cells = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "key", "copies", "shingles"))
    return (cells.groupBy("component", "low", "high").applyInArrow(count, f"key {kind}, links long")
            .groupBy("key").agg(F.sum("links").alias("links")))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                      links: bool = True) -> DataFrame:
    """(key, n_shingles, component_id, n_links) of every row.

    Two rows are linked if the Jaccard similarity of their sets of ``size``-word shingles
    (A-Z lower-cased; the whole text if it has fewer words) is at least ``percent`` per cent.
    ``component_id`` is the least key reachable by links, so rows with equal sets share one.
    ``n_links`` is the number of other rows that a row is linked to; without ``links`` it is left out.
    NULL texts and texts without words are linked with nothing. Keys are unique and not NULL.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    profiles = stored(shingle_profiles(rows, size), "shingle-profiles")
    classes = stored(profiles.where("n > 0").groupBy("name", "check", "n").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")), "classes")
    shared = stored(shared_signatures(set_signatures(rows, size, percent), percent), "shared-signatures")

    members = stored(shared.groupBy("least", "name").agg(F.sum("sets").alias("typical")).join(
        classes.join(profiles.select("key", *PARITIES), F.col("first") == F.col("key")).drop("first", "check", "copies"), "name"), "members")
    center = (members.groupBy("least").agg(F.max_by(F.struct("key", "n", *PARITIES), F.struct("typical", "key")).alias("center"))
              .select("least", "center.*"))
    x, y = _prefixed(center, "x"), _prefixed(members, "y")
    to_center = (y.join(x, (F.col("x_least") == F.col("y_least")) & (F.col("x_key") != F.col("y_key")) & _possible("x", "y", percent))
                 .select(F.col("x_key").alias("a"), F.col("y_key").alias("b")).distinct())
    central = stored(_linked(to_center, rows, profiles, size, percent), "links")

    group = central.groupBy(F.col("b").alias("key")).agg(F.min("a").alias("group"))
    others = members.join(center, ["least", "key"], "left_anti").join(group, "key", "left").withColumn("group", F.coalesce("group", "key"))
    x, y = _prefixed(others, "x"), _prefixed(others, "y")
    rest = (x.join(y, (F.col("x_least") == F.col("y_least")) & (F.col("x_key") < F.col("y_key"))
                   & (F.col("x_group") != F.col("y_group")) & _possible("x", "y", percent))
            .select(F.col("x_key").alias("a"), F.col("y_key").alias("b")).distinct())
    more = _linked(rest, rows, profiles, size, percent)

    reached = stored(components(central.unionByName(more)), "components")
    found = classes.join(reached, F.col("first") == F.col("node"), "left").withColumn("component", F.coalesce("component", "first"))
    columns = [F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")]
    if links:
        sets = list_sets(rows, reached.select(F.col("node").alias("a"), F.col("component").alias("b")), size)
        grouped = found.where("node IS NOT NULL").select(F.col("first").alias("key"), "component", "n", "copies")
        linked = count_links(grouped.join(sets, "key"), percent).withColumnRenamed("key", "linked")
        found = (found.join(linked, F.col("first") == F.col("linked"), "left")
                 .withColumn("links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))))
        columns.append(F.coalesce("links", F.lit(0)).alias("n_links"))
    return (profiles.select("key", "n", F.when(F.col("n") > 0, F.col("name")).alias("name"), "check")
            .join(found, ["name", "check", "n"], "left").select(columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on four-word shingles, and each document's number of links."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
