"""Probability of whole texts under a unigram model of subwords.

A word can be cut into the pieces of a given vocabulary in many ways. Its probability is
the sum over all of them, found by a forward recursion in log space. Pieces never cross
words, so a text's probability follows from its words and one end of text.

The piece probabilities start from the vocabulary's order and are then estimated from the
expected number of times each piece is used in the training words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import exp, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.languages import held_out
from accountpulse.llm.storage import stored
from accountpulse.llm.tokens import read_ranks
from accountpulse.llm.words import LETTER, POWER, Tally, take_words, text_blocks, utf8, word_hashes, word_spans

# The longest words, in bytes, that are worked on many at a time.
MANY_BYTES = 48
# At most so many of the most frequent words go to every task, which looks up most of a text with them.
FREQUENT = 1 << 17
# Text whose words are made distinct at once.
COUNTED_BYTES = 1 << 23
LN10 = log(10)


@dataclass
class PieceModel:
    """Vocabulary pieces with their natural-log probabilities, ordered by hash, and that of the end of text."""

    pieces: list[bytes]
    hashes: np.ndarray
    scores: np.ndarray
    end: float

    def __post_init__(self):
        self.lengths = sorted({len(p) for p in self.pieces})

    @cached_property
    def index(self) -> dict[bytes, int]:
        return {piece: i for i, piece in enumerate(self.pieces)}


def first_model(ranks: dict[bytes, int]) -> PieceModel:
    """All pieces that can stand in a lower-cased word behind its blank, likelier the earlier they come in the vocabulary."""
    blanks = b" \t\n\r\v\f"
    usable = [p for p in ranks if p == p.lower()
              and (letters := p.removeprefix(b" ")) == letters.translate(None, blanks)]
    hashes = np.array([_piece_hash(p) for p in usable], np.uint64)
    order = np.argsort(hashes)
    weights = 1 / (np.array([ranks[p] for p in usable], float) + 10)
    scores = np.log(weights / (weights.sum() * 1.01))
    return PieceModel([usable[i] for i in order], hashes[order], scores[order], log(0.01 / 1.01))


def _values(letters: np.ndarray) -> np.ndarray:
    return np.where(letters == 32, np.uint64(0xD6E8FEB86659FD93), LETTER[False][letters])


def _piece_hash(piece: bytes) -> int:
    return (_values(np.frombuffer(piece, np.uint8)) * POWER[:len(piece)]).sum()


def _lattice(model: PieceModel, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For words of one length (a row each): begin, end, the rows with a piece there, and its index."""
    values, lengths = _values(letters), set(model.lengths)
    for begin in range(letters.shape[1]):
        found = np.zeros(len(letters), np.uint64)
        for end in range(begin + 1, min(begin + model.lengths[-1], letters.shape[1]) + 1):
            found += values[:, end - 1] * POWER[end - 1 - begin]
            if end - begin not in lengths:
                continue
            at = np.minimum(np.searchsorted(model.hashes, found), len(model.hashes) - 1)
            rows = np.flatnonzero(model.hashes[at] == found)
            if len(rows):
                yield begin, end, rows, at[rows]


def _forward(model: PieceModel, steps: list, shape: tuple[int, int]) -> np.ndarray:
    """Log probability of each word's first bytes, for every number of bytes."""
    total = np.full((shape[1] + 1, shape[0]), -np.inf)
    total[0] = 0
    for begin, end, rows, at in steps:
        total[end][rows] = np.logaddexp(total[end][rows], total[begin][rows] + model.scores[at])
    return total


def _backward(model: PieceModel, steps: list, shape: tuple[int, int]) -> np.ndarray:
    total = np.full((shape[1] + 1, shape[0]), -np.inf)
    total[-1] = 0
    for begin, end, rows, at in reversed(steps):
        total[begin][rows] = np.logaddexp(total[begin][rows], total[end][rows] + model.scores[at])
    return total


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (with the blank in front) of words up to MANY_BYTES, a length at a time."""
    body, at = utf8(words)
    size = np.diff(at)
    for n in np.unique(size[size <= MANY_BYTES]).tolist():
        rows = np.flatnonzero(size == n)
        for part in np.array_split(rows, max(1, len(rows) * (n + 1) // (1 << 17))):
            letters = np.full((len(part), n + 1), 32, np.uint8)
            letters[:, 1:] = body[at[part][:, None] + np.arange(n)]
            yield part, letters


def _log_sum(ways: list[float]) -> float:
    most = max(ways)
    return most + log(sum(exp(way - most) for way in ways))


def long_word(model: PieceModel, word: bytes, uses: np.ndarray | None = None, count: int = 0) -> float:
    """The recursion for a single word of any length; adds its pieces' expected uses to ``uses``."""
    word = b" " + word
    ahead, steps = [0.0], []
    for end in range(1, len(word) + 1):
        ways = [(end - size, at) for size in model.lengths if size <= end and (at := model.index.get(word[end - size:end])) is not None]
        steps.append(ways)
        ahead.append(_log_sum([ahead[begin] + model.scores[at] for begin, at in ways]))
    if uses is not None:
        behind: list[list[float]] = [[] for _ in word] + [[0.0]]
        for end in range(len(word), 0, -1):
            rest = _log_sum(behind[end]) if behind[end] else -inf
            for begin, at in steps[end - 1]:
                behind[begin].append(rest + model.scores[at])
                uses[at] += count * exp(ahead[begin] + model.scores[at] + rest - ahead[-1])
    return float(ahead[-1])


def word_scores(model: PieceModel, words: pa.Array) -> np.ndarray:
    """Natural-log probability of every word over all ways to cut it into pieces."""
    out = np.full(len(words), np.nan)
    for rows, letters in _by_length(words):
        out[rows] = _forward(model, list(_lattice(model, letters)), letters.shape)[-1]
    for row in np.flatnonzero(np.isnan(out)).tolist():
        out[row] = long_word(model, words[row].as_py().encode())
    return out


def expected_uses(model: PieceModel, words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used on average in the counted words, over all ways to cut them."""
    uses = np.zeros(len(model.pieces))
    for rows, letters in _by_length(words):
        steps = list(_lattice(model, letters))
        ahead, behind = _forward(model, steps, letters.shape), _backward(model, steps, letters.shape)
        for begin, end, own, at in steps:
            share = np.exp(ahead[begin][own] + model.scores[at] + behind[end][own] - ahead[-1][own])
            uses += np.bincount(at, share * counts[rows[own]], len(uses))
    for row in np.flatnonzero(pc.binary_length(words).to_numpy(zero_copy_only=False) > MANY_BYTES).tolist():
        long_word(model, words[row].as_py().encode(), uses, counts[row])
    return uses


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all lower-cased words in ``text``; n counts those in rows where ``learned`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, known, names = Tally(np.uint64), np.empty(0, np.uint64), []
        for rows, body, at in text_blocks(batches, size=COUNTED_BYTES):
            starts, first = word_spans(body, at)
            hashes = word_hashes(body, starts, True)
            distinct, where = np.unique(hashes, return_index=True)
            new = ~np.isin(distinct, known, assume_unique=True)
            names.append((distinct[new], take_words(body, at, starts, where[new])))
            known = np.union1d(known, distinct[new])
            learned = np.repeat(rows.column("learned").to_numpy(zero_copy_only=False), np.diff(first))
            tally.add(hashes[learned])
        codes, counts = tally.merge()
        for distinct, words in names:
            at = np.minimum(np.searchsorted(codes, distinct), max(len(codes) - 1, 0))
            n = np.where(codes[at] == distinct, counts[at], 0) if len(codes) else np.zeros(len(distinct), np.int64)
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n)], names=["word", "n"])

    return docs.select("text", "learned").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learned_model(counts: DataFrame, ends: int, ranks: dict[bytes, int]) -> PieceModel:
    """Estimate the piece probabilities from all training words and ``ends`` ends of text."""
    start = first_model(ranks)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(start.pieces))
        for batch in batches:
            uses += expected_uses(start, batch.column("word"), batch.column("n").to_numpy())
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

    uses = np.full(len(start.pieces), 0.1)
    for piece, n in counts.where("n > 0").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
        uses[piece] += n
    total = uses.sum() + ends + 0.1
    return PieceModel(start.pieces, start.hashes, np.log(uses / total), log((ends + 0.1) / total))


def most_frequent(words: DataFrame, limit: int) -> DataFrame:
    """The words with the largest ``n``, at most ``limit``: all from a count on that a small histogram gives."""
    # Counts rise by about a tenth from one step to the next.
    step = F.floor(F.log2(F.col("n") + 1) * 8)
    left, least = limit, None
    for at, size in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if (left := left - size) < 0:
            break
        least = at
    return words.where(F.lit(False) if least is None else step >= least)


def score_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                learned: str = "learned") -> DataFrame:
    """Score every whole text by two models that learn from the rows where ``learned`` is true.

    Returns the key, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (smoothed word frequencies) and score (the subword model), both
    as log10 probabilities. NULL texts count as empty: one end. Keys should be unique;
    rows that share one get the sum of their scores for words that are not frequent.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = stored(word_counts(rows), "word-counts")
    ends = rows.where("learned").count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    smooth = float(np.log10(tokens + distinct + 1))
    model = learned_model(counts, ends, ranks)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            body, at = utf8(words)
            hashes = word_hashes(body, at[:-1], True)
            n = batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(n), pa.array(np.log10(n + 1) - smooth),
                 pa.array(word_scores(model, words) / LN10)], names=["hash", "n", "base", "score"])

    judged = stored(counts.mapInArrow(judge, "hash long, n long, base double, score double"), "word-scores")
    top = most_frequent(judged, FREQUENT).toPandas().sort_values("hash")
    frequent, known = top["hash"].to_numpy(), (top["n"] > 0).to_numpy().astype(float)
    values = np.stack([known, top["base"].to_numpy(), top["score"].to_numpy()])
    end = np.array([float(ends > 0), np.log10(ends + 1) - smooth, model.end / LN10])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what the frequent words give, and a row for every other word."""
        names = ["key", "hash", "n_tokens", "known", "base", "score"]
        for block, body, at in text_blocks(batches):
            starts, first = word_spans(body, at)
            hashes = word_hashes(body, starts, True).view(np.int64)
            place = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            hit = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            row = np.repeat(np.arange(block.num_rows), np.diff(first))
            sums = [np.bincount(row[hit], v[place[hit]], block.num_rows) + e for v, e in zip(values, end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.nulls(block.num_rows, pa.int64()), pa.array(np.diff(first) + 1), *map(pa.array, sums)],
                names=names)
            rare = np.flatnonzero(~hit)
            none = pa.nulls(len(rare), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(row[rare])), pa.array(hashes[rare]), pa.nulls(len(rare), pa.int64()),
                 none, none, none], names=names)

    found = stored(rows.select("key", "text").mapInArrow(
        look_up, f"key {kind}, hash long, n_tokens long, known double, base double, score double"), "text-scores")
    rare = (found.where("hash IS NOT NULL").select("key", "hash").join(judged, "hash").groupBy("key")
            .agg(F.sum((F.col("n") > 0).cast("long")).alias("known_rare"), F.sum("base").alias("base_rare"),
                 F.sum("score").alias("score_rare")))
    zero = F.lit(0)
    return found.where("hash IS NULL").join(rare, "key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("known_rare", zero)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("base_rare", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("score_rare", zero)).alias("score"))


def document_likelihood(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from those that are not held out."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out(7).alias("held_out"))
    scores = score_texts(docs.withColumn("learned", ~F.col("held_out")), ranks)
    return scores.withColumn("held_out", held_out(7))
