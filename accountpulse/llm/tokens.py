"""Byte-level BPE encoding of whole texts by a given vocabulary, and decoding.

Texts are cut into overlapping chunks that are split into pre-tokens on their own. Two
neighbours are joined where their pre-tokens begin at the same place: from there on both
splits are the same, because a match depends only on what follows it. Long texts have
their chunks split in parallel tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]):
    """Text -> ids, with every match of the pattern encoded separately and no special tokens."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def stitched(chunks: list[str], step: int, split) -> list[str]:
    """Pre-tokens of a text from those of its chunks.

    ``chunks`` start every ``step`` characters and reach into the next one; ``split`` gives
    a chunk's pre-tokens. A chunk's last pre-token may go on behind its end, so it only
    counts at the end of the text. Where neighbours share no boundary, as in one very long
    word, the part since the last certain boundary is split again together with the next chunk.
    """
    done: list[str] = []
    begin, text, pieces = 0, chunks[0], split(chunks[0])
    for i, following in enumerate(chunks[1:], 1):
        start = i * step
        ends = (begin + np.cumsum([len(p) for p in pieces[:-1]], dtype=np.int64)) if len(pieces) > 1 else np.array([], int)
        later = split(following)
        starts = start + np.concatenate([[0], np.cumsum([len(p) for p in later[:-1]], dtype=np.int64)])
        common = np.intersect1d(ends, starts)
        if len(common):
            done += pieces[:np.searchsorted(ends, common[0]) + 1]
            pieces = later[np.searchsorted(starts, common[0]):]
            text, begin = following[common[0] - start:], int(common[0])
        else:
            sure = int(ends[-1]) if len(ends) else begin
            done += pieces[:-1]
            text, begin = text[sure - begin:] + following[begin + len(text) - start:], sure
            pieces = split(text)
    return done + pieces


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(key, tokens): the ids of every whole text, as the vocabulary's own library gives them.

    Special tokens in a text are ordinary text. NULL and empty texts have no tokens. Every
    row gives a row, repeated keys and texts too.
    """
    kind = docs.schema[key].dataType
    schema = StructType([StructField("key", kind), StructField("tokens", ArrayType(IntegerType()))])
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                ids = pa.array(map(ids_of, part.column(1).to_pylist()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["key", "tokens"])

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN).findall
        for batch in batches:
            pieces = pa.array([split(t) for t in batch.column("part").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pieces], names=["row", "key", "i", "pieces"])

    def join_chunks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("i")
        parts = ["".join(p) for p in group["pieces"]]
        known = dict(zip(parts, (list(p) for p in group["pieces"]), strict=True))
        split = regex.compile(PATTERN).findall
        pieces = stitched(parts, chunk, lambda t: known[t] if t in known else split(t))
        ids = list(chain.from_iterable(map(encoder(ranks), pieces)))
        return pd.DataFrame({"key": group["key"].iloc[:1], "tokens": [ids]})

    short = rows.where(F.length("text") <= chunk).mapInArrow(encode_short, schema)
    cut = rows.where(F.length("text") > chunk).select(
        F.monotonically_increasing_id().alias("row"), "key", "text").select(
        "row", "key", F.explode(F.expr(f"sequence(0, int((length(text) - 1) div {chunk}))")).alias("i"), "text")
    parts = cut.select("row", "key", "i", F.col("text").substr(F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("part"))
    pieces = parts.repartition("row", "i").mapInArrow(
        split_chunks, f"row long, key {kind.simpleString()}, i int, pieces array<string>")
    return short.unionByName(pieces.groupBy("row").applyInPandas(join_chunks, schema)).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Replace a column of token ids by ``bytes``, the tokens' bytes end to end; NULL gives none."""
    others = [c for c in encoded.columns if c not in (tokens, "bytes")]
    schema = StructType([*(encoded.schema[c] for c in others), *StructType().add("bytes", "binary")])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: body for body, rank in ranks.items()}.__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                body = [b"".join(map(token, ids or ())) for ids in part.column(tokens).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(body, pa.binary())],
                                                 names=[*others, "bytes"])

    return encoded.mapInArrow(join, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded bytes."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    encoded = encode(docs, ranks).select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"),
                                         F.sha2(ids, 256).alias("ids_sha256"))
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                         F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token digests of every document by the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks(path))
