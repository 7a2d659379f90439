"""Conversations brought back to the order of a chat with the fewest and least edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, perhaps after
one system turn. Every turn is kept (K), given another role (R) or deleted (D), and empty
turns can be inserted (I). The letters of all edits, in order, are the conversation's audit.

The cheapest audits are found turn by turn for each state a conversation can be in. They share
their beginnings as linked nodes. Of equally cheap audits the first in the alphabet wins: links
to ancestors 1, 2, 4 ... letters back, with a rolling hash of everything before, find the first
difference without reading the letters. Long conversations are worked on in blocks, from every
state a block can begin in.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accountpulse.llm.storage import stored

# Turn numbers of one conversation that are worked on together.
BLOCK = 256
# Results gathered before they are passed on.
ROWS = 2048
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
PRIME = (1 << 61) - 1

# What a conversation ended with so far: nothing, a system turn, a user's turn, an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = (EMPTY, SYSTEM, USER, ASSISTANT)
# The state after a user's or an assistant's turn is added.
NEXT = {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}

BLOCKS = (
    "block long, turns long, low long, high long, blank long, duplicate long, truncated long, illegal long, first string, "
    "last string, paths array<struct<start: int, end: int, cost: long, edits: string>>")
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "pieces array<struct<block: long, start: int, edits: string>>")
REPAIRED = "block long, place long, edit string, role string, text string"


class Audit:
    """One letter of an audit, linked to the letters before it."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % PRIME if before else 0
        self.back = [before] if before else []
        while before and len(before.back) >= len(self.back):  # back[i] is 2 ** i letters back
            before = before.back[len(self.back) - 1]
            self.back.append(before)

    def first(self, length: int) -> Audit:
        """The audit of the first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.back:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


def same(a: Audit, b: Audit) -> bool:
    """Whether the letters are equal; equal hashes are verified up to the node both share."""
    if a.hash != b.hash or a.length != b.length:
        return False
    while a is not b and a.letter == b.letter and a.back:
        a, b = a.back[0], b.back[0]
    return a is b or a.letter == b.letter


def precedes(a: Audit, b: Audit) -> bool:
    """Whether ``a`` comes before ``b`` in the alphabet."""
    x, y = a.first(b.length), b.first(a.length)
    if x.hash == y.hash:
        return a.length < b.length if same(x, y) else str(a) < str(b)
    for i in reversed(range(len(x.back))):
        if i < len(x.back) and x.back[i].hash != y.back[i].hash:
            x, y = x.back[i], y.back[i]
    return x.letter < y.letter if same(x.back[0], y.back[0]) else str(a) < str(b)


def _offer(found: dict, state: int, cost: int, audit: Audit) -> None:
    """Enter an audit if it is the best of its state so far."""
    if state not in found or cost < found[state][0] or (cost == found[state][0] and precedes(audit, found[state][1])):
        found[state] = cost, audit


def _insert(found: dict) -> dict:
    """Allow for inserted turns: at most one of a user and one of an assistant help at one place."""
    for states in ((EMPTY, SYSTEM, ASSISTANT), (USER,)):
        for state in states:
            if state in found:
                cost, audit = found[state]
                _offer(found, NEXT[state], cost + INSERT, Audit(audit, "I"))
    return found


def edit(found: dict, initial: str, fault: str | None) -> dict:
    """The best audit of each state after one more turn with this initial of its role."""
    after: dict = {}
    for state, (cost, audit) in found.items():
        _offer(after, state, cost + DELETE, Audit(audit, "D"))
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        if state == EMPTY and initial == "s":
            _offer(after, SYSTEM, cost + extra, Audit(audit, "K"))
        if initial == ROLE[NEXT[state]][0]:
            _offer(after, NEXT[state], cost + extra, Audit(audit, "K"))
        else:
            _offer(after, NEXT[state], cost + extra + REROLE, Audit(audit, "R"))
    return _insert(after)


COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal")
LEGAL = ("su", "ua", "au")


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    """The rows of each run with equal values in the columns ``keys``."""
    return groupby(chain.from_iterable(b.to_pylist() for b in batches), itemgetter(*keys))


def _mapped(rows: DataFrame, function, columns: str) -> DataFrame:
    """Apply a function from Arrow batches to dictionaries with ``conv`` and the declared columns."""
    schema = StructType([rows.schema["conv"], *StructType.fromDDL(columns)])

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, names = function(batches), to_arrow_schema(schema)
        while waiting := list(islice(found, ROWS)):
            yield pa.RecordBatch.from_pylist(waiting, names)

    return rows.mapInArrow(batched, schema)


def _plan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Counts of each block of turns, and its best edits from every state to every other."""
    for (conv, block), own in _groups(batches, "conv", "block"):
        rows = list(own)
        initials = [r["role"][:1] for r in rows]
        turns = {r["turn"] for r in rows} - {None}
        paths = []
        for start in STATES if block else (EMPTY,):
            found = _insert({start: (0, Audit())})
            for initial, r in zip(initials, rows, strict=True):
                found = edit(found, initial, r["fault"])
            paths += [{"start": start, "end": end, "cost": cost, "edits": str(audit)} for end, (cost, audit) in found.items()]
        faults = Counter(r["fault"] for r in rows)
        yield {"conv": conv, "block": block, "turns": len(turns), "low": min(turns, default=None), "high": max(turns, default=None),
               "blank": faults["blank"], "duplicate": faults["duplicate"], "truncated": faults["truncated"],
               "illegal": sum(a + b not in LEGAL for a, b in pairwise(initials)),
               "first": initials[0], "last": initials[-1], "paths": paths}


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The report of each conversation, with the edits chosen for each of its blocks."""
    for conv, own in _groups(batches, "conv"):
        found, steps = {EMPTY: (0, Audit())}, []
        counts, turns, before = Counter(), [], None
        for block in own:
            after, chosen = {}, {}
            for path in block["paths"]:
                if path["start"] in found:
                    cost, audit = found[path["start"]]
                    for letter in path["edits"]:
                        audit = Audit(audit, letter)
                    _offer(after, path["end"], cost + path["cost"], audit)
                    if after[path["end"]][1] is audit:
                        chosen[path["end"]] = path
            found = after
            steps.append((block["block"], chosen))
            counts.update({name: block[name] for name in COUNTS})
            counts["illegal"] += before is not None and before + block["first"] not in LEGAL
            before = block["last"]
            turns += [t for t in (block["low"], block["high"]) if t is not None]
        end = EMPTY if EMPTY in found else ASSISTANT
        if found[ASSISTANT][0] < found[end][0] or (found[ASSISTANT][0] == found[end][0] and precedes(found[ASSISTANT][1], found[end][1])):
            end = ASSISTANT
        cost, audit = found[end]
        pieces = []
        for block, chosen in reversed(steps):
            path = chosen[end]
            pieces.append({"block": block, "start": path["start"], "edits": path["edits"]})
            end = path["start"]
        yield {"conv": conv, "gaps": max(turns) - min(turns) + 1 - counts["turns"] if turns else 0,
               **{name: counts[name] for name in COUNTS[1:]}, "cost": cost, "audit": str(audit), "pieces": pieces}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Turns after their block's edits, in order."""
    for (conv, block), own in _groups(batches, "conv", "block"):
        row = next(own)
        state, place = row["start"], 0
        for letter in row["edits"]:
            if letter != "D":
                kept = letter == "K"
                state = SYSTEM if kept and row["role"][:1] == "s" else NEXT[state]
                place += 1
                yield {"conv": conv, "block": block, "place": place, "edit": letter,
                       "role": row["role"] if kept else ROLE[state], "text": "" if letter == "I" else row["text"]}
            if letter != "I":
                row = next(own, None)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    The report has one row for each conversation: ``gaps`` in its turn numbers; how many turns
    are ``blank``, ``duplicate`` (role and text seen before) or ``truncated`` (no end of a
    sentence), by the first of these that holds; ``illegal`` successions of roles; ``cost`` and
    ``audit`` of the repair. The second table has ``role``, ``text`` and ``edit`` of every turn
    that stays, ordered by ``block`` and ``place``; inserted turns are empty.

    Turns are taken by number, NULL first, and equal numbers by role and text. Rows without a
    conversation are left out. A NULL role is none of the known ones, a NULL text is blank.
    """
    rows = turns.select(F.col(conversation).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where("conv IS NOT NULL")
    block = F.greatest(F.lit(0), F.floor(F.coalesce("turn", F.lit(0)) / BLOCK))
    ordered = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    solid = F.rtrim("text", F.lit(BLANKS))
    ordered_rows = stored(rows.withColumn("block", block).select(
        "*", F.row_number().over(ordered).alias("place"), F.right(solid, F.lit(1)).alias("last"), F.sha2("text", 256).alias("digest")), "turns")

    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("block", "place")) > 1
    fault = F.when(F.col("last") == "", "blank").when(seen, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    judged = ordered_rows.select("conv", "block", "place", "turn", "role", fault.alias("fault"))
    planned = _mapped(judged.repartition("conv", "block").sortWithinPartitions("conv", "block", "place"), _plan_blocks, BLOCKS)
    report = stored(_mapped(planned.repartition("conv").sortWithinPartitions("conv", "block"), _join_blocks, REPORT), "repairs")

    pieces = report.select("conv", F.inline("pieces"))
    edited = (ordered_rows.select("conv", "block", "place", "role", "text").join(pieces, ["conv", "block"])
              .repartition("conv", "block").sortWithinPartitions("conv", "block", "place"))
    repaired = _mapped(edited, _apply, REPAIRED)
    return report.drop("pieces").withColumnRenamed("conv", conversation), repaired.withColumnRenamed("conv", conversation)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv, own in _groups(batches, "conv"):
        digest = hashlib.sha256()
        for i, turn in enumerate(own):
            digest.update(f"{chr(10) * (i > 0)}{turn['role']}:{turn['text']}".encode())
        yield {"conv": conv, "repaired_sha256": digest.hexdigest()}


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of every ``conv_id`` of ``conversations``, with a digest of the repaired turns.

    A conversation without turns has nothing wrong and an empty repair.
    """
    report, repaired = repair_conversations(turns)
    in_order = repaired.withColumnRenamed("conv_id", "conv").repartition("conv").sortWithinPartitions("conv", "block", "place")
    digests = _mapped(in_order, _digest, "repaired_sha256 string").withColumnRenamed("conv", "conv_id")
    found = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
    return found.na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()})
