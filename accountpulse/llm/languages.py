"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every language has the n-grams (runs of four UTF-8 bytes of lower-cased text, everything
but letters read as one blank) that are typical of it. Up to 64 languages share one filter:
each position holds a bit per language, so the AND of an n-gram's positions is the set of
languages that contain it. More languages have further filters, one for each 64. A text's language is the one that contains most of its n-grams,
after the hits expected from false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from accountpulse.llm.storage import stored
from accountpulse.llm.words import Tally, mix, text_blocks

GRAM = 4
HASHES = 3
# Languages that share a filter: the bits of its widest positions.
SHARED = 64
# An n-gram must make up this share of a language's text, so a language has 20,000 at most
# and the filter's size has a bound whatever the corpus.
MIN_SHARE = 1 / 20_000
# ... and be at least this frequent, compared with the language in which it is most frequent.
MIN_RATIO = 0.5
UNDETERMINED = "und"

FOLD = np.arange(256, dtype=np.uint8)
FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32
CHUNK = 1 << 15


@dataclass
class LanguageFilter:
    """Languages in order, a Bloom filter for each SHARED of them, and the chance of a false hit in each language."""

    languages: list[str]
    filters: list[np.ndarray]
    false_hits: np.ndarray


def containing(slices: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each n-gram the bit mask of the filter's languages that contain it."""
    found = None
    for at in _positions(grams, len(slices)):
        found = slices[at] if found is None else found & slices[at]
    return found


def _positions(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    step = (spread >> np.uint64(32)) | np.uint64(1)
    for _ in range(HASHES):
        yield (spread & np.uint64(size - 1)).astype(np.int64)
        spread = spread + step


def _padded(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Lower-case the text and put blanks on both sides, so that one letter is an n-gram too."""
    for batch in batches:
        lower = pc.utf8_lower(pc.fill_null(batch.column(text), ""))
        column = pc.binary_join_element_wise(" ", lower, "  ", "")
        yield batch.set_column(batch.schema.get_field_index(text), text, column)


def row_grams(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of padded rows, and the index of each row's first (one more than rows)."""
    folded = FOLD[body]
    blank = folded == 32
    keep = np.ones(len(folded), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[at[:-1]] = keep[at[1:] - 1] = True
    at = np.concatenate([[0], np.cumsum(keep)])[at]
    folded = folded[keep]
    if len(folded) < GRAM:
        return np.empty(0, np.uint32), np.zeros(len(at), np.int64)
    grams = np.ndarray((len(folded) - GRAM + 1,), "<u4", folded, strides=(1,)).copy()
    whole = np.ones(len(folded), bool)
    for i in range(1, GRAM):
        whole[np.maximum(at[1:] - i, 0)] = False
    first = np.concatenate([[0], np.cumsum(whole)])[at]
    return grams[whole[:len(grams)]], first


def count_grams(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, gram, n): how often each n-gram stands in all texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, Tally] = {}
        for rows, body, at in text_blocks(_padded(batches, "text")):
            grams, first = row_grams(body, at)
            names = np.array(rows.column("lang").to_pylist(), object)
            for name in set(names):
                own = np.repeat(names == name, np.diff(first))
                tallies.setdefault(name, Tally(np.uint32)).add(grams[own])
        for name, tally in tallies.items():
            grams, n = tally.merge()
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": n})

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    return (labelled.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit_language_filter(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageFilter:
    """Learn from every row with a language. Rows without one are left out; NULL texts teach nothing.

    At most 20,000 n-grams of each language come to the driver.
    """
    counts = stored(count_grams(docs, lang, text), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).toPandas().sort_values("lang", ignore_index=True)
    if not len(totals):
        return LanguageFilter([], [], np.zeros(0))
    numbered = docs.sparkSession.createDataFrame(
        [(name, i, total) for i, (name, total) in enumerate(zip(totals["lang"], totals["total"].tolist(), strict=True))],
        "lang string, number int, total long")
    typical = (counts.join(F.broadcast(numbered), "lang")
               .select("number", "gram", (F.col("n") / F.col("total")).alias("share"))
               .where(F.col("share") >= MIN_SHARE)).toPandas()
    return build_filter(totals["lang"].tolist(), typical)


def build_filter(languages: list[str], typical: pd.DataFrame) -> LanguageFilter:
    """Enter (number of the language, gram, share) rows into filters with at least eight positions per n-gram."""
    typical = typical[typical["share"] >= MIN_RATIO * typical.groupby("gram")["share"].transform("max")]
    filters, filled = [], []
    for begin in range(0, len(languages), SHARED):
        count = min(SHARED, len(languages) - begin)
        part = typical[typical["number"].between(begin, begin + count - 1)]
        size = 1 << max(10, int(8 * max(1, part["gram"].nunique()) - 1).bit_length())
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if count <= 8 * t().itemsize)
        slices = np.zeros(size, kind)
        for number, own in part.groupby("number")["gram"]:
            for at in _positions(own.to_numpy(np.uint32), size):
                slices[at] |= kind(1 << (number - begin))
        filters.append(slices)
        filled += [np.mean((slices >> kind(i)) & kind(1)) for i in range(count)]
    return LanguageFilter(languages, filters, np.array(filled) ** HASHES)


def _decide(model: LanguageFilter, grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's language, and the share of its n-grams which that language contains."""
    hits = np.zeros((len(model.languages), len(first) - 1))
    for begin in range(0, len(grams), CHUNK):
        part = grams[begin:begin + CHUNK]
        inside = np.clip(first - begin, 0, len(part))
        for number, slices in enumerate(model.filters):
            masks = containing(slices, part)
            for i, own in enumerate(hits[number * SHARED:(number + 1) * SHARED]):
                total = np.concatenate([[0], np.cumsum((masks >> masks.dtype.type(i)) & masks.dtype.type(1), dtype=np.int64)])
                own += np.diff(total[inside])
    count = np.diff(first)
    expected = model.false_hits[:, None]
    real = np.clip((hits - count * expected) / (1 - expected), 0, None)
    best = real.argmax(axis=0)
    return best, np.minimum(real.max(axis=0) / np.maximum(count, 1), 1.0)


def predict_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; input columns of these names are replaced.

    NULL texts and texts without a letter are ``und`` with score 0, as is everything if no
    language was learned. Ties, and texts without a known n-gram, go to the first language in
    alphabetical order.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(text), r"\p{L}"), False)
            known = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
            names, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            done = 0
            for rows, body, at in text_blocks(_padded(iter([batch]), text), text) if known.any() else ():
                here = slice(done, done := done + rows.num_rows)
                best, share = _decide(model, *row_grams(body, at))
                names[here] = np.array(model.languages, object)[best]
                scores[here] = share
            names[~known], scores[~known] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.mapInArrow(predict, schema)


def least_scores(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, float]:
    """For each language the score under which a text is not taken to be in it.

    A quarter of the labelled texts is judged by what the others teach. The least score is a
    third of what is usual for a language there, and no more than 99 % of its texts reach.
    Languages without such texts are missing.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    judged = F.crc32("text") % 4 == 2
    found = predict_language(labelled.where(judged), fit_language_filter(labelled.where(~judged))).where("lang = lang_pred")
    rows = found.groupBy("lang").agg(F.percentile_approx("score", [0.01, 0.5]).alias("at")).collect()
    return {r["lang"]: min(r["at"][0], r["at"][1] / 3) for r in rows}


def held_out(remainders: int):
    """Whether a document is kept from learning: its id's CRC-32 leaves the remainder 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % remainders == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_filter(docs.where(~held_out(4)))
    return predict_language(docs.select("doc_id", held_out(4).alias("held_out"), "text"), model).drop("text")
