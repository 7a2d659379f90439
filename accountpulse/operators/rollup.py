"""Many filtered distinct counts and once-per-key sums in two aggregations.

A report with dozens of ``COUNT(DISTINCT CASE WHEN p THEN id END)`` columns over
different ids makes Spark copy every row once per distinct expression
(``Expand``). Here each row is instead turned into a handful of
``(kind, id, flags...)`` records — one per kind of entity it mentions (user,
access code, session, content, ...) — and

1. records are grouped by ``(group keys, kind, id)``, OR-ing each flag and
   keeping one value per money column (so a key replicated by joins or repeated
   extracts counts once). This aggregation runs partially before the shuffle,
   and because the id is part of the shuffle key a very large account is spread
   over many tasks;
2. the deduplicated records are grouped by the group keys alone, counting true
   flags and adding values. This input is already small.

Optionally, records of one kind are checked for membership in a key table
(for example "the user exists in the profile register") between the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entity:
    """A kind of id a row can mention, e.g. ``Entity("user", F.col("user_id"))``."""

    kind: str
    id: Column


@dataclass(frozen=True)
class DistinctCount:
    """Number of distinct ids of ``kind`` with at least one row where ``where`` holds."""

    name: str
    kind: str
    where: Column | None = None
    needs_member: bool = False


@dataclass(frozen=True)
class OnceSum:
    """Sum of ``value`` over distinct ids of ``kind``, each id counted once, rows limited by ``where``."""

    name: str
    kind: str
    value: Column
    where: Column | None = None
    scale: int = 6


@dataclass(frozen=True)
class Membership:
    """Records of ``kind`` count for ``needs_member`` measures only if their id is in ``keys``."""

    kind: str
    keys: DataFrame  # one column of ids
    broadcast: bool = False  # ship the keys to every task (only for a key set of proven size)


def distinct_rollup(df: DataFrame, group: Sequence[str], entities: Sequence[Entity],
                    measures: Sequence[DistinctCount | OnceSum],
                    membership: Membership | None = None) -> DataFrame:
    """One row per group present in ``df`` with every measure (0 when nothing matches)."""
    group = list(group)
    by_kind: dict[str, list] = {e.kind: [] for e in entities}
    for m in measures:
        if m.kind not in by_kind:
            raise ValueError(f"measure {m.name} uses unknown kind {m.kind}")
        by_kind[m.kind].append(m)

    # Each measure's value on a row is computed once, as a plain column.
    row_values = {}
    for i, m in enumerate(measures):
        if isinstance(m, DistinctCount):
            v = F.coalesce(m.where, F.lit(False)) if m.where is not None else F.lit(True)
        else:
            v = F.round(m.value.cast(f"decimal(18,{m.scale})"), m.scale)
            if m.where is not None:
                v = F.when(m.where, v)
        row_values[f"_r{i}"] = v
    index = {m.name: i for i, m in enumerate(measures)}
    ids = {f"_id_{e.kind}": e.id.cast("string") for e in entities}
    prepared = df.select(*group, *[v.alias(k) for k, v in {**ids, **row_values}.items()])

    # Measures of one kind share positional slots, so a record carries only as many
    # flag and value fields as the busiest kind needs. The records are written as
    # one SQL expression: a single generator, evaluated inside the scan's stage.
    n_flags = max([sum(isinstance(m, DistinctCount) for m in ms) for ms in by_kind.values()] + [0])
    n_vals = max([sum(isinstance(m, OnceSum) for m in ms) for ms in by_kind.values()] + [0])
    slot_of: dict[str, str] = {}
    code = {e.kind: i for i, e in enumerate(entities)}  # kinds travel as small integers

    def record(e: Entity) -> str:
        flags = [m for m in by_kind[e.kind] if isinstance(m, DistinctCount)]
        vals = [m for m in by_kind[e.kind] if isinstance(m, OnceSum)]
        fields = [f"'kind', CAST({code[e.kind]} AS TINYINT)", f"'id', `_id_{e.kind}`"]
        for j in range(n_flags):
            if j < len(flags):
                slot_of[flags[j].name] = f"f{j}"
                fields.append(f"'f{j}', `_r{index[flags[j].name]}`")
            else:
                fields.append(f"'f{j}', CAST(NULL AS BOOLEAN)")
        for j in range(n_vals):
            if j < len(vals):
                slot_of[vals[j].name] = f"v{j}"
                fields.append(f"'v{j}', CAST(`_r{index[vals[j].name]}` AS DECIMAL(18,6))")
            else:
                fields.append(f"'v{j}', CAST(NULL AS DECIMAL(18,6))")
        return "named_struct(" + ", ".join(fields) + ")"

    # Records whose id is NULL are never built: the array keeps only the entities present.
    generator = F.expr("inline(filter(array(" + ", ".join(
        f"CASE WHEN `_id_{e.kind}` IS NOT NULL THEN {record(e)} END" for e in entities) + "), r -> r IS NOT NULL))")
    records = prepared.select(*group, generator)
    slots = [f"f{j}" for j in range(n_flags)] + [f"v{j}" for j in range(n_vals)]
    # Step 1: one record per (group, kind, id); flags OR-ed, one value kept per key.
    per_id = records.groupBy(*group, "kind", "id").agg(*[F.expr(f"max({x}) AS {x}") for x in slots])

    member_names = [m.name for m in measures if isinstance(m, DistinctCount) and m.needs_member]
    if membership is not None and member_names:
        kind = F.lit(code[membership.kind]).cast("tinyint")
        keys = (membership.keys.select(kind.alias("kind"),
                                       F.col(membership.keys.columns[0]).cast("string").alias("id"))
                .where(F.col("id").isNotNull()).distinct().withColumn("_member", F.lit(True)))
        # Joined on (kind, id), so records of other kinds pass through unmatched and the plan
        # stays a single pass over the records.
        per_id = per_id.join(F.broadcast(keys) if membership.broadcast else keys, ["kind", "id"], "left")
    elif member_names:
        raise ValueError("measures need membership but none was given")

    # Step 2: per group, count true flags and add values of each measure's kind.
    aggs = []
    for m in measures:
        slot = slot_of[m.name]
        if isinstance(m, DistinctCount):
            member = " AND coalesce(_member, false)" if m.needs_member else ""
            aggs.append(F.expr(f"CAST(count(CASE WHEN kind = {code[m.kind]} AND {slot}{member} THEN 1 END) AS BIGINT)"
                               f" AS `{m.name}`"))
        else:
            aggs.append(F.expr(f"coalesce(sum(CASE WHEN kind = {code[m.kind]} THEN {slot} END), "
                               f"CAST(0 AS DECIMAL(28,6))) AS `{m.name}`"))
    return per_id.groupBy(*group).agg(*aggs)
