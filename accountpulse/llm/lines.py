"""Boilerplate lines that many documents share, removed from all but one of them.

A line's key is the line without blanks at its ends, with A-Z lower-cased. Hashes of the keys
are dealt over segments, each with a Bloom filter of what has been seen once. What is seen
again enters a second filter, which is small enough for every task. Only lines found there,
the suspected repeats, are shuffled, as SHA-256 digests that count documents exactly. Texts
move only for documents with a suspected repeat.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.storage import stored

BLANKS = b" \t\n\v\f\r"
SEGMENTS = 1024
# Bytes of the filter of repeated lines that every task holds: 16 bits for each of 33 million
# repeated lines. More lines make more false suspects, whose shuffle is all they cost.
FILTER_BYTES = 1 << 26
# Bits for each key in the filters of lines seen once.
KEY_BITS = 16
# Tasks that share the documents of one line.
SPREAD = 32
# Hashes gathered before they are passed on.
BATCH = 1 << 18


def line_key(line: bytes, least: int) -> bytes | None:
    """The key of a line, or None if it has fewer than ``least`` characters."""
    key = line.strip(BLANKS).lower()
    return key if len(key) >= least and len(key.decode("utf-8", "replace")) >= least else None


def _keys(text: str | None, least: int) -> set[bytes]:
    if not text or len(text) < least:
        return set()
    return {key for line in text.encode("utf-8", "replace").split(b"\n") if (key := line_key(line, least))}


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two positions below ``bits``, a power of two, for each hash; the segment's bits of the hash are not used."""
    low = np.uint64(bits - 1)
    return hashes & low, (hashes >> np.uint64(27) ^ hashes << np.uint64(5)) & low


def _contains(bitmap: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    found = [(bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 for at in places]
    return (found[0] & found[1]).astype(bool)


def _enter(bitmap: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> None:
    for at in places:
        np.bitwise_or.at(bitmap, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))


def _segment(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(54)).astype(np.int64)


def repeated_filter(docs: DataFrame, text: str, least: int, filter_bytes: int) -> dict[int, bytes]:
    """For each segment the packed Bloom filter of keys that at least two documents may hold.

    Hashes, 8 bytes a line, are all that is shuffled. A task gives a key at most twice for each
    ``BATCH`` hashes, so a line that every document has does not fill one segment.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[int] = []

        def packed() -> pa.RecordBatch:
            hashes, count = np.unique(np.array(waiting, np.uint64), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(count, 2))
            at = np.searchsorted(_segment(hashes), np.arange(SEGMENTS + 1))
            own = [i for i in range(SEGMENTS) if at[i] < at[i + 1]]
            return pa.RecordBatch.from_pydict({"segment": pa.array(own, pa.int32()),
                                               "hashes": pa.array([hashes[at[i]:at[i + 1]].tobytes() for i in own], pa.binary())})

        for batch in batches:
            for value in batch.column(0):
                waiting += map(xxhash.xxh3_64_intdigest, _keys(value.as_py(), least))
                if len(waiting) >= BATCH:
                    yield packed()
                    waiting.clear()
        yield packed()

    hashes = stored(docs.select(text).mapInArrow(hash_lines, "segment int, hashes binary"), "line-hashes")
    total_bytes = hashes.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    once_bits = 1 << max(10, (KEY_BITS * total_bytes // 8 // SEGMENTS).bit_length())
    twice_bits = 8 * filter_bytes // SEGMENTS

    def find_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, current = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()),
                                               "twice": pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())})

        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if segment != current:
                    if current is not None:
                        yield done()
                    current, once, twice = segment, np.zeros(once_bits // 8, np.uint8), np.zeros(twice_bits // 8, np.uint8)
                own, count = np.unique(np.frombuffer(packed.as_buffer(), np.uint64), return_counts=True)
                places = _places(own, once_bits)
                again = own[(count > 1) | _contains(once, places)]
                _enter(once, places)
                _enter(twice, _places(again, twice_bits))
        if current is not None:
            yield done()

    found = (hashes.repartition("segment").sortWithinPartitions("segment")
             .mapInArrow(find_repeated, "segment int, twice binary"))
    return {r["segment"]: bytes(r["twice"]) for r in found.toLocalIterator()}


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 40, documents: int = 5,
                        filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Documents without the lines that at least ``documents`` rows share, except in the one with the largest ``key``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns of these names are
    replaced. Only keys of at least ``least`` characters are compared. Lines end at a line
    feed; a NULL or empty text is one empty line, and stays as it is. The kept document keeps
    all its copies of a line. Rows with the same ``key`` count as separate documents and
    decide alike; NULL keys are below all others, and if no holder of a line has a key, all
    keep it.
    """
    docs = docs.drop("n_lines", "n_dropped")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(repeated_filter(docs, text, least, filter_bytes))
    bits = 8 * filter_bytes // SEGMENTS

    @F.pandas_udf("array<binary>")
    def suspects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        repeated = np.zeros(filter_bytes, np.uint8)
        for segment, packed in shared.value.items():
            repeated[segment * bits // 8:(segment + 1) * bits // 8] = np.frombuffer(zlib.decompress(packed), np.uint8)

        def digests(value: str | None) -> list[bytes]:
            keys = list(_keys(value, least))
            if not keys:
                return []
            hashes = np.array([*map(xxhash.xxh3_64_intdigest, keys)], np.uint64)
            begin = _segment(hashes).astype(np.uint64) * np.uint64(bits)
            found = _contains(repeated, tuple(begin + at for at in _places(hashes, bits)))
            return [hashlib.sha256(keys[i]).digest() for i in np.flatnonzero(found)]

        for texts in batches:
            yield texts.map(digests)

    @F.pandas_udf(f"{text} string, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for value, digests in zip(texts, dropped, strict=True):
            gone = set() if digests is None else {bytes(d) for d in digests}
            lines = value.encode("utf-8", "replace").split(b"\n")
            kept = [line for line in lines if not gone or (k := line_key(line, least)) is None or hashlib.sha256(k).digest() not in gone]
            out.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=[text, "n_dropped"])

    n_lines = (F.length(F.coalesce(text, F.lit(""))) - F.length(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(""))) + 1).cast("long")
    marked = docs.select("*", n_lines.alias("n_lines"), suspects.asNondeterministic()(text).alias("_suspects"))
    plain = marked.where(F.size("_suspects") == 0).drop("_suspects").withColumn("n_dropped", F.lit(0).cast("long"))
    others = stored(marked.where(F.size("_suspects") > 0).withColumn("_row", F.monotonically_increasing_id()), "suspected-lines")

    # A line that very many documents hold is spread over several tasks of the join.
    held = others.select("_row", F.col(key).alias("_key"), (F.col("_row") % SPREAD).alias("_part"), F.explode("_suspects").alias("_line"))
    repeated = (held.groupBy("_line").agg(F.count("*").alias("_n"), F.max("_key").alias("_last"))
                .where(F.col("_n") >= documents)
                .select("_line", "_last", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<long>")).alias("_part")))
    dropped = (held.join(repeated, ["_line", "_part"]).where(~F.col("_key").eqNullSafe(F.col("_last")))
               .groupBy("_row").agg(F.collect_list("_line").alias("_dropped")))
    cleaned = (others.join(dropped, "_row", "left").withColumn("_clean", without(text, "_dropped"))
               .withColumn(text, F.col("_clean")[text]).withColumn("n_dropped", F.col("_clean.n_dropped")))
    columns = [*docs.columns, "n_lines", "n_dropped"]
    return plain.select(columns).unionByName(cleaned.select(columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
