"""Clean a document table for training: one stage after another, each on what the last one kept.

A stage takes (spark, docs, folder) and returns documents with the same columns; the last
returns them as tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.contamination import SHINGLE, find_leaks, words_of
from accountpulse.llm.languages import UNDETERMINED, fit_language_filter, least_scores, predict_language
from accountpulse.llm.secrets import find_secrets, masked
from accountpulse.llm.similar import similar_documents
from accountpulse.llm.storage import stored
from accountpulse.llm.tokens import encode, read_ranks


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in no known language if any language could be learned."""
    model = fit_language_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = spark.createDataFrame(list(least_scores(docs).items()), "lang_pred string, least double")
    # The documents' own columns go by other names meanwhile, as some may be called like a result.
    own = {name: f"own_{name}" for name in docs.columns}
    judged = predict_language(docs.withColumnsRenamed(own), model, text=own["text"]).join(F.broadcast(least), "lang_pred", "left")
    known = (F.col("score") > 0) & (F.col("score") >= F.coalesce("least", F.lit(0.0)))
    kept = judged.where((F.col("lang_pred") != UNDETERMINED) & known)
    return kept.select(*(F.col(renamed).alias(name) for name, renamed in own.items()))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, stored so that it stays the same.

    Ids may be NULL or repeated, so they cannot tell rows apart.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep one document: that with the least id, if any has one."""
    rows = numbered(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = similar_documents(rows, key="_row", links=False).join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, or are one if it has under five words, as clean texts say such too."""
    rows = numbered(docs)
    found = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key="_row")
    leaks = stored(found.groupBy(F.col("_row").alias("leak")).agg(F.max("size").alias("words")), "leaks")
    leaked = (F.col("_row") == F.col("leak")) & ((F.col("words") >= SHINGLE) | (F.col("words") == F.size(words_of("text"))))
    return rows.join(leaks, leaked, "left_anti").select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking credentials in the texts; every document stays."""
    rows = numbered(docs)
    live = stored(find_secrets(rows, key="_row").where("live").select("_row", "start", "end", "live"), "live-secrets")
    return masked(rows, live, key="_row").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, tokens) by the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return encode(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_live_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table in ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
