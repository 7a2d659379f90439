import random
from collections import Counter

import corpus_pipeline
from accountpulse.llm.contamination import RADIUS, block_limits, document_leaks, find_leaks
from tests.llm._texts import SCHEMA, odd_rows, prose

ITEMS = "item_id long, text string"


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)) if words)


def leaks_by_hand(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """(doc, item) by comparing every window of every text with every item."""
    found = set()
    for item, text in items:
        words = (text or "").lower().split()
        wanted = shingles(words)
        for doc, body, *_ in docs:
            whole = (body or "").lower().split()
            windows = (shingles(whole[i:i + len(words)]) for i in range(max(1, len(whole) - len(words) + 1)))
            if words and any((w & wanted).total() >= 0.8 * (w | wanted).total() for w in windows if w):
                found.add((doc, item))
    return found


def test_leaks_at_any_place_and_with_a_changed_word(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (20, 35, 60, 60)]
    changed = items[2].split()
    changed[0] = "other"
    rows = odd_rows(50) + [(i, prose(rng, 17 * i) + " " + item.upper() + "\n" + prose(rng, 40), "", "", "") for i, item in enumerate(items)]
    rows += [(10, prose(rng, 3) + " " + " ".join(changed), "", "", ""), (11, " ".join(items[1].split()[:12]) + prose(rng, 50), "", "", "")]
    benchmark = spark.createDataFrame([*enumerate(items), (4, None), (5, ""), (6, "same text")], ITEMS)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["item_id"]): r["start"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0): 0, (1, 1): 17, (2, 2): 34, (3, 3): 51, (10, 2): 3, (56, 6): 0, (57, 6): 0}
    assert find_leaks(docs.where("false"), benchmark).collect() == [] == find_leaks(docs, benchmark.where("false")).collect()


def test_every_window_against_every_item(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randint(1, 40))) for i in range(30)] + [(30, "a b a b a b a b a b a b"), (31, "three short words")]
    docs = [*odd_rows(100), (90, "a b " * 40, "", "", ""), (91, "He wrote three  Short words.", "", "", ""), (92, "three short words", "", "", "")]
    for i, (_, text) in enumerate(items * 2):
        words = text.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, f"{prose(rng, rng.randint(0, 30))} {' '.join(words)} {prose(rng, rng.randint(0, 30))}", "", "", ""))
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    expected = leaks_by_hand(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) > 20
    assert (92, 31) in expected and (91, 31) not in expected


def test_documents_and_benchmark_of_an_extract(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    short = [d for d in docs if len(d["text"] or "") < 1000]
    ids = {d["doc_id"] for d in short}
    found = {(r["doc_id"], r["item_id"]) for r in document_leaks(spark, folder).collect()}
    assert {f for f in found if f[0] in ids} == leaks_by_hand(short, items) != set()


def test_fingerprints_within_the_radius_meet_on_a_block():
    rng = random.Random(3)
    for radius in (0, 3, RADIUS):
        limits = block_limits(radius)
        assert sum(bits for _, bits, _ in limits) == 64
        for _ in range(2000):
            flipped = sum(1 << i for i in rng.sample(range(64), radius))
            assert any((flipped >> low & ((1 << bits) - 1)).bit_count() <= distance for low, bits, distance in limits)


def test_rows_with_one_id_are_searched_one_by_one(spark):
    rng = random.Random(6)
    item = prose(rng, 30)
    halves = item.split()[:15], item.split()[15:]
    docs = [(1, prose(rng, 40)), (1, f"{prose(rng, 9)} {item}"), (2, " ".join(halves[0])), (2, " ".join(halves[1])), (None, item), (None, None)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(0, item)], ITEMS))
    assert sorted((r["doc_id"] or 0, r["start"]) for r in found.collect()) == [(0, 0), (1, 9)]


def test_short_items_drop_only_documents_that_are_one(spark, scratch):
    spark.createDataFrame([(0, "It is so"), (1, "one two three four five six")], ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "it is so"), (2, "She says it is so today"), (3, "zero one two three four five six")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert [r["doc_id"] for r in kept.collect()] == [2]
