import hashlib
import random
from collections import Counter

from accountpulse.llm.lines import document_lines, drop_repeated_lines
from tests.llm._texts import SCHEMA, odd_rows, prose

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=40, documents=5):
    """{id: [(lines, dropped, text), ...]} by counting every line of every row."""
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    count = Counter(k for own in keys for k in set(own))
    ids = {}
    for (i, _), own in zip(rows, keys, strict=True):
        for k in own:
            ids.setdefault(k, []).append(i)
    last = {k: max((i for i in own if i is not None), default=None) for k, own in ids.items()}
    found = {}
    for (i, text), own in zip(rows, keys, strict=True):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, own, strict=True) if len(k) < least or count[k] < documents or last[k] == i]
        found.setdefault(i, []).append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return {i: sorted(own) for i, own in found.items()}


def test_shared_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(4)
    shared = [prose(rng, 12) + " " + "é" * n for n in range(8)]
    short, unkeyed = "x" * 39, prose(rng, 15)
    rows = [(r[0], r[1]) for r in odd_rows(500)]
    for i in range(60):
        lines = [prose(rng, rng.randint(1, 20)) for _ in range(rng.randint(0, 5))] + rng.sample(shared, rng.randint(0, 4))
        lines += [short, " " * 45] + [rng.choice(shared).upper() + " \t\r"] * (i % 3)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += rows[10:13] + [(59, shared[0] + "\nother text of a repeated id"), (None, shared[1])]
    rows += [(None, unkeyed)] * 6
    docs = spark.createDataFrame([(i, t, None, None, "clash") for i, t in rows], SCHEMA).withColumnRenamed("score", "n_lines")
    found = {}
    for r in drop_repeated_lines(docs.repartition(7)).collect():
        found.setdefault(r["doc_id"], []).append((r["n_lines"], r["n_dropped"], r["text"] or ""))
    assert {i: sorted(own) for i, own in found.items()} == expected(rows)
    assert sum(n for own in found.values() for _, n, _ in own) > 50
    assert drop_repeated_lines(docs.where("false")).collect() == []


def test_a_full_filter_changes_no_result(spark):
    rng = random.Random(5)
    shared = prose(rng, 20)
    rows = [(i, "\n".join([prose(rng, 20) for _ in range(20)] + [shared] * (i % 2))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(r["n_lines"], r["n_dropped"], r["text"])] for r in drop_repeated_lines(docs, filter_bytes=1024).collect()}
    assert found == expected(rows)


def test_every_document_against_counting(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    digest = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, [(n, gone, text)] in expected(rows).items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in document_lines(spark, folder).collect()} == digest
