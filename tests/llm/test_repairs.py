import hashlib
import random
import re
from itertools import product

import pytest

from accountpulse.llm import repairs
from accountpulse.llm.repairs import BLOCK, Audit, precedes, repair_conversations, repair_digests

# Made-up turns for the tests.
TEXTS = ["Yes.", "Why?", "it stops here", "", " \n", "One. Two!", "Yes."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def faults(rows):
    """The first fault of each (turn, role, text) row in order."""
    seen, found = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def least_repair(rows):
    """(cost, audit, lines) by trying all edits with at most two insertions at a place."""
    broken, best = faults(rows), None
    places = [["", "u", "a", "ua", "au"]] * (len(rows) + 1)
    options = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in broken]
    for added in product(*places):
        for edits in product(*options):
            cost, audit, lines, roles = 0, "", [], ""
            for i, inserted in enumerate(added):
                cost, audit, roles = cost + 3 * len(inserted), audit + "I" * len(inserted), roles + inserted
                lines += [{"u": "user:", "a": "assistant:"}[r] for r in inserted]
                if i < len(rows):
                    e, (_, role, text) = edits[i], rows[i]
                    audit += e[0]
                    if e != "D":
                        name = {"K": role or "", "Ru": "user", "Ra": "assistant"}[e]
                        cost += 3 * (e != "K") + 3 * (broken[i] == "truncated")
                        roles, lines = roles + (name[:1] or "-"), [*lines, f"{name}:{text}"]
                    else:
                        cost += 4
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return best


@pytest.mark.parametrize("prime", [repairs.PRIME, 3])
def test_audits_are_ordered_even_when_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(repairs, "PRIME", prime)
    rng = random.Random(prime)
    nodes = [Audit()]
    for _ in range(400):
        nodes.append(Audit(rng.choice(nodes[-40:]), rng.choice("DK")))
    for _ in range(4000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert precedes(a, b) == (str(a) < str(b))


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(8)
    talks = {c: sorted(((t, rng.choice(ROLES), rng.choice(TEXTS)) for t in rng.sample(range(9), rng.randint(1, 3))), key=lambda r: r[0])
             for c in range(120)}
    talks[200] = [(None, None, None), (None, "user", "Hi."), (5, "assistant", "x" * 30_000)]
    rows = [(c, *turn, "clash") for c, turns in talks.items() for turn in turns] + [(None, 1, "user", "lost", "")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    ids = spark.createDataFrame([(c,) for c in [*talks, 300]], "conv_id long")
    found = {r["conv_id"]: r for r in repair_digests(turns, ids).collect()}
    for c, own in talks.items():
        cost, audit, lines = least_repair(own)
        broken, numbers = faults(own), [t for t, *_ in own if t is not None]
        r = found[c]
        assert (r["cost"], r["audit"]) == (cost, audit), own
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [broken.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        first = [(role or "-")[0] for _, role, _ in own]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:], strict=False))
    assert tuple(found[300])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_digests(turns.where("false"), ids.where("false")).collect() == []


def test_blocks_of_a_long_conversation_agree_with_one_block(spark, monkeypatch):
    rng = random.Random(6)
    talk = [(1, t, rng.choice(ROLES), f"{rng.choice(TEXTS)}{rng.choice(['', t])}") for t in range(3 * BLOCK + 20) if t % 7]
    turns = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")

    def repaired():
        report, kept = repair_conversations(turns)
        return report.collect(), [(r["role"], r["text"], r["edit"]) for r in kept.orderBy("block", "place").collect()]

    in_blocks = repaired()
    monkeypatch.setattr(repairs, "BLOCK", 10 * BLOCK)
    assert repaired() == in_blocks
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, *_ in in_blocks[1]))
