"""Quality rules: statistics of each text, and an isolation forest over them.

Fixed rules reject texts that are very short or mostly repetition. Of the rest, a text is
rejected if its statistics are unusual: random splits isolate it after few steps. How few
is too few is set by labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from accountpulse.llm.storage import stored
from accountpulse.llm.words import IS_BLANK, mix, row_counts, text_blocks, window_hashes, word_hashes, word_spans

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?|=+<>/\\@#$%^&*_~0123456789", np.uint8))
WINDOW = 5
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
BINS = 1000


def repeated_words(body: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a window of five words which the row has twice or more."""
    runs, begin, where = window_hashes(word_hashes(body, starts, False), first, WINDOW)
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(begin))
    keys = runs ^ mix(row + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(starts) + WINDOW, bool)
    for i in range(WINDOW):
        covered[where[twice] + i] = True
    return row_counts(covered[:len(starts)], first)


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def rule_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the RULES of every whole text; NULL counts as empty.

    Words and their code points, symbols, lines equal to an earlier one, words in repeated
    five-word windows, capitals A-Z, and digits and marks that prose uses rarely.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, body, at in text_blocks(batches):
            starts, first = word_spans(body, at)
            between = IS_BLANK[body] | ((body & 0xC0) == 0x80)
            raw = body.tobytes()
            lines = [repeated_lines(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.array(np.diff(at) - row_counts(between, at)),
                 pa.array(row_counts(SYMBOLS[body], at)), pa.array(lines, pa.int64()),
                 pa.array(repeated_words(body, starts, first)), pa.array(row_counts(CAPITALS[body], at)),
                 pa.array(row_counts(MARKS[body], at))], names=["key", *RULES])

    kind = docs.schema[key].dataType.simpleString()
    measured = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        measure, f"key {kind}, " + ", ".join(f"{name} long" for name in RULES))
    return measured.withColumnRenamed("key", key)


def features(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Rule statistics per word, one row per text. Repetition is left to the fixed rule."""
    words = np.maximum(columns["n_words"], 1)
    return np.stack([columns[name] / words for name in ("word_chars", "n_symbols", "n_capitals", "n_marks")], axis=1)


@dataclass
class IsolationForest:
    """Trees as rows of node arrays: the feature (-1: leaf), the split value, and the left child."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    usual_length: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Near 1 for a row that is isolated after few splits, below 0.5 for a usual one."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value, child in zip(self.feature, self.value, self.child, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                right = x[rows, np.maximum(feature[node], 0)] > value[node]
                node = np.where(inner, child[node] + right, node)
            total += value[node]
        return 2 ** (-total / len(self.feature) / self.usual_length)


def usual_path(n: int) -> float:
    """Average length of an unsuccessful search in a random binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_forest(x: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 7) -> IsolationForest:
    """Grow each tree on its own random rows by random splits of random features."""
    random = np.random.default_rng(seed)
    rows = min(rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    shape = (trees, 2 * rows + 1)
    feature, value, child = np.full(shape, -1), np.zeros(shape), np.zeros(shape, np.int64)
    for tree in range(trees):
        waiting, used = [(0, x[random.choice(len(x), rows, replace=False)], 0)], 1
        while waiting:
            node, part, level = waiting.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(low < high)
            if level == depth or not len(varied):
                value[tree, node] = level + usual_path(len(part))
                continue
            f = random.choice(varied)
            split = random.uniform(low[f], high[f])
            right = part[:, f] > split
            feature[tree, node], value[tree, node], child[tree, node] = f, split, used
            waiting += [(used, part[~right], level + 1), (used + 1, part[right], level + 1)]
            used += 2
    return IsolationForest(feature, value, child, max(usual_path(rows), 1.0))


def sampled(share: float, *columns: str) -> Column:
    """Whether a hash of the row falls into this share of all 53-bit numbers, fine enough for any table."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) < F.lit(int(share * (1 << 53)))


def sample_rows(statistics: DataFrame, limit: int, key: str = "doc_id") -> np.ndarray:
    """Features of about ``limit`` rows, chosen by their hash: the bound on what the forest learns from."""
    share = min(1.0, limit / max(statistics.count(), 1))
    chosen = statistics.where(sampled(share, key, *RULES)).select(*RULES)
    return features({name: column.to_numpy() for name, column in chosen.limit(2 * limit).toPandas().items()})


def anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``anomaly`` (0 to 1) to every row of rule statistics."""
    schema = StructType([*statistics.schema, StructField("anomaly", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.score(features({name: batch.column(name).to_numpy() for name in RULES}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=schema.names)

    return statistics.mapInArrow(score, schema)


def calibrated_threshold(labelled: DataFrame, good_loss: float) -> float:
    """The anomaly score above which labelled rows are best rejected.

    ``labelled`` has ``anomaly`` and ``quality`` (1 good, 0 bad). Of the thresholds that
    reject at most ``good_loss`` of the good rows, take the one with the largest difference
    between the rejected shares of bad and good rows. Without good and bad rows, or if no
    threshold tells them apart, nothing is rejected.
    """
    bins = labelled.where("quality IS NOT NULL").groupBy((F.col("anomaly") * BINS).cast("int").alias("bin")).agg(
        F.sum((F.col("quality") == 1).cast("long")), F.sum((F.col("quality") != 1).cast("long"))).collect()
    good, bad = np.zeros(BINS + 1), np.zeros(BINS + 1)
    for i, g, b in bins:
        good[i], bad[i] = g, b
    if not good.sum() or not bad.sum():
        return 1.0
    lost, caught = (part[::-1].cumsum()[::-1] / part.sum() for part in (good, bad))
    gain = np.where(lost <= good_loss, caught - lost, -1)
    best = len(gain) - 1 - int(gain[::-1].argmax())
    return best / BINS if gain[best] > 0 else 1.0


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = 25_600, good_loss: float = 0.01) -> DataFrame:
    """Rule statistics of every document with ``base_failed``, ``anomaly`` and ``kept``.

    The forest learns from about ``sample`` documents that pass the fixed rules. An empty
    table gives an empty result; without labels only the fixed rules reject.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    statistics = stored(rule_statistics(docs).withColumn("base_failed", failed), "rule-statistics")
    passing = statistics.where("NOT base_failed")
    rows = sample_rows(passing, sample)
    if not len(rows):
        return statistics.withColumn("anomaly", F.lit(0.0)).withColumn("kept", ~F.col("base_failed"))
    scored = anomaly_scores(statistics, fit_forest(rows))
    threshold = calibrated_threshold(
        scored.where("NOT base_failed").join(labels.select("doc_id", "quality"), "doc_id"), good_loss)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each document, calibrated with the labelled ones."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
