"""Finding benchmark items inside documents with SimHash fingerprints of item-sized windows.

A document's windows have as many words as the item they are compared with. A window's
fingerprint is the SimHash of its five-word shingles. Fingerprints are cut into a few blocks,
and an item is listed under every value near its own on each block. How near is such that
fingerprints within the largest allowed Hamming distance meet on at least one block; pairs
found that way are checked by the exact similarity of their weighted shingles.
Windows without any shingle of an item have similarity 0 with it and are not fingerprinted.
An item under five words is one shingle, so it is found where it stands word for word.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in 10 of 64 bits on average, and in more than 20 once in 10,000 pairs.
RADIUS = 20
# With fewer and longer blocks fewer unrelated pairs meet, but an item has more values near its own: 2,526 with five.
BLOCKS = 5
# Item shingles that are broadcast at once; a larger benchmark is searched in several passes.
PASS_SHINGLES = 500_000


def words_of(text: str) -> Column:
    """Lower-cased words of a text column; none for a NULL or blank text."""
    bare = F.expr(f"btrim(lower(`{text}`), ' \\t\\n\\u000b\\f\\r')")
    return F.when(F.length(bare) > 0, F.split(bare, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def shingled(rows: DataFrame, words: str = "words", length: int = SHINGLE) -> DataFrame:
    """A row for each shingle of ``length`` words, with its place; fewer words are one shingle, and none have none."""
    places = F.expr(f"IF(size({words}) > 0, sequence(0, greatest(0, size({words}) - {length})), array())")
    # The hash skips the NULLs past the end, so a short text has the hash of its words alone.
    shingle = F.xxhash64(*(F.get(F.col(words), F.col("at") + i) for i in range(length)))
    return rows.withColumn("at", F.explode(places)).withColumn("shingle", shingle)


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """The SimHash of each group of (keys, shingle, weight) rows: the majority of each bit by weight."""
    bits = [F.sum(F.shiftright("shingle", i).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"bit{i}") for i in range(64)]
    sums = shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *bits)
    parts = [F.when(2 * F.col(f"bit{i}") > F.col("total"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
             for i in range(64)]
    return sums.select(*keys, "total", reduce(lambda a, b: a.bitwiseOR(b), parts).alias("print"))


def block_limits(radius: int, blocks: int = BLOCKS) -> list[tuple[int, int, int]]:
    """(first bit, bits, distance) of each block.

    If two fingerprints differ by more than its distance on every block, they differ by more than ``radius``.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(low, high - low, (radius + 1 + i) // blocks - 1) for i, (low, high) in enumerate(pairwise(edges))]


def in_blocks(prints: DataFrame, radius: int) -> DataFrame:
    """A row for each block of ``print``, with its number and bits."""
    parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << bits) - 1)).alias("bits"))
             for i, (low, bits, _) in enumerate(block_limits(radius))]
    return prints.select("*", F.inline(F.array(*parts)))


def with_near_values(prints: DataFrame, radius: int) -> DataFrame:
    """The blocks of ``print``, each with every value within its distance."""
    flips = [prints.sparkSession.range(1 << bits).where(F.bit_count("id") <= distance).select(F.lit(i).alias("block"), F.col("id").alias("flip"))
             for i, (_, bits, distance) in enumerate(block_limits(radius))]
    near = in_blocks(prints, radius).join(F.broadcast(reduce(DataFrame.unionByName, flips)), "block")
    return near.withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip"))).drop("flip")


def _found(docs: DataFrame, items: DataFrame, lengths: list[int], radius: int, similarity: float) -> DataFrame:
    """Matches of one pass of items: (key, item, start, size, similarity). ``lengths`` are those of the items' shingles."""
    weight = F.count("*").alias("weight")
    places = shingled(items)
    seeds = F.broadcast(places.select("shingle", F.col("at").alias("offset"), F.size("words").alias("size")).distinct())
    length = F.size("words")
    parts = reduce(DataFrame.unionByName, (shingled(docs, length=n) for n in lengths))
    windows = (parts.join(seeds, "shingle")
               .withColumn("start", F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), length - F.col("size"))))
               .select("key", "start", "size", F.expr("slice(words, start + 1, size)").alias("words"))
               .groupBy("key", "start", "size").agg(F.first("words").alias("words")))
    window = ["key", "start", "size"]
    window_shingles = shingled(windows).groupBy(*window, "shingle").agg(weight)
    item_shingles = places.groupBy("item", F.size("words").alias("size"), "shingle").agg(weight)
    left = in_blocks(fingerprints(window_shingles, window), radius)
    right = with_near_values(fingerprints(item_shingles, ["item", "size"]), radius).withColumnsRenamed({"total": "item_total", "print": "item_print"})
    near = (left.join(right, ["size", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(*window, "item", "total", "item_total").distinct())
    shared = (near.join(window_shingles, window)
              .join(item_shingles.withColumnRenamed("weight", "item_weight"), ["item", "size", "shingle"])
              .groupBy(*window, "item", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("both")))
    value = F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))
    return shared.withColumn("similarity", value).where(F.col("similarity") >= similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               radius: int = RADIUS, similarity: float = SIMILARITY) -> DataFrame:
    """(key, item, start, size, similarity): the best window of each document for each item it contains.

    ``start`` and ``size`` count words. NULL and blank texts match nothing. Items with equal
    texts are all reported. Rows with the same key, also NULL, are searched one by one, and
    the best window of them all is reported.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(text).alias("words"))
    words = words_of(text)
    rows = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(words).alias("text")).alias("key"), words.alias("words"))
    size = F.size("words")
    total, lengths = items.where(size > 0).agg(F.sum(size), F.sort_array(F.collect_set(F.least(size, F.lit(SHINGLE))))).first()
    passes = max(1, ceil((total or 0) / PASS_SHINGLES))
    part = F.pmod(F.xxhash64("words"), F.lit(passes))
    found = reduce(DataFrame.unionByName, (_found(rows, items.where(part == i), lengths or [SHINGLE], radius, similarity) for i in range(passes)))
    best = F.max_by(F.struct("start", "size", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return found.groupBy("key.id", "item").agg(best).select(F.col("id").alias(key), F.col("item").alias(item), "best.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
