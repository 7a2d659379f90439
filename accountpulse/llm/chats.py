"""Chat transcripts from logs that store a conversation again after every turn.

Each logged snapshot of a conversation is a prefix of the next. Rolling hashes of the turns
find snapshots that a longer conversation starts with; only maximal conversations are kept
and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountpulse.llm.storage import stored

# Turns of one conversation that are worked on together; longer ones are spread over tasks.
BLOCK = 256


def _hash_sums(*columns: str) -> list[Column]:
    """A 128-bit sum of turn hashes, in parts that cannot overflow."""
    parts = []
    for salt in (1, 2):
        value = F.xxhash64(F.lit(salt), *columns)
        parts += [F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))]
    return parts


def prefixes(turns: DataFrame) -> DataFrame:
    """Add ``place`` (turns so far) and ``prefix`` (a hash of them) to (conv, turn, role, text) rows.

    Sums are taken over blocks of turn numbers first, so a very long conversation is not
    sorted in one task.
    """
    values = ["h0", "h1", "h2", "h3"]
    block = F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK).alias("block")
    order = ["turn", "role", "text"]
    rows = turns.select("*", block, *(v.alias(n) for n, v in zip(values, _hash_sums("turn", "role", "text"), strict=True)))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv", "block").agg(F.count("*").alias("n"), *(F.sum(v).alias(v) for v in values))
              .select("conv", "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ["n", *values])))
    within = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(v).over(within) + F.col(f"{v}_before") for v in values]
    return rows.join(blocks, ["conv", "block"]).select(
        "conv", "turn", "role", "text", (F.count("*").over(within) + F.col("n_before")).alias("place"),
        F.sha2(F.concat_ws(",", *sums), 256).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns, with their place, of the conversations that no longer one starts with; of equal ones the least id stays."""
    marked = stored(prefixes(turns), "chat-prefixes")
    length = marked.groupBy("conv").agg(F.max("place").alias("place"))
    whole = marked.select("conv", "place", "prefix").join(length, ["conv", "place"])
    inner = marked.select("conv", "place", "prefix").join(length, ["conv", "place"], "left_anti").select("place", "prefix").distinct()
    kept = (whole.join(inner, ["place", "prefix"], "left_anti")
            .groupBy("place", "prefix").agg(F.min("conv").alias("conv")).select("conv"))
    return marked.join(kept, "conv").drop("prefix")


def render(conversations: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """(conv, part, turns, text): each conversation in the ChatML format.

    A part has up to BLOCK turns; the parts of a conversation, end to end, are its whole
    transcript. Markers inside a turn's text get a blank after their first character, so a
    text cannot open or close a turn.
    """
    body = F.coalesce("text", F.lit(""))
    for marker in (begin, end):
        body = F.replace(body, F.lit(marker), F.lit(marker[0] + " " + marker[1:]))
    turn = F.concat(F.lit(begin), F.coalesce("role", F.lit("unknown")), F.lit("\n"), body, F.lit(end + "\n"))
    part = F.floor((F.col("place") - 1) / BLOCK).cast("int").alias("part")
    ordered = F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"))))
    return conversations.groupBy("conv", part).agg(F.count("*").alias("turns"), F.array_join(ordered["turn"], "").alias("text"))


def chat_transcripts(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Rendered maximal conversations of (conversation, turn, role, text) rows.

    Exactly repeated rows count once; turns with the same number are ordered by role and
    text. A NULL role is ``unknown``, a NULL text is empty, and rows without a conversation
    are left out.
    """
    rows = turns.select(F.col(conversation).alias("conv"), "turn", "role", "text").where("conv IS NOT NULL").distinct()
    return render(maximal_conversations(rows)).withColumnRenamed("conv", conversation)


def conversation_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts of all logged conversations, without snapshots of longer ones."""
    return chat_transcripts(spark.read.parquet(f"{folder}/conversations.parquet"))
