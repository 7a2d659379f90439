import random

from accountpulse.llm import similar
from accountpulse.llm.components import components
from accountpulse.llm.similar import similar_documents
from tests.llm._texts import SCHEMA, odd_rows, prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def brute_force(rows, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()} if low != high else group
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rng, rows = random.Random(3), odd_rows(5000)
    for family in range(25):
        base = prose(rng, rng.choice([3, 5, 8, 12, 30, 80, 300])).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy), "en", "s", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    for size, percent in ((4, 85), (5, 80)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in similar_documents(docs, size=size, percent=percent).collect()}
        assert found == brute_force(rows, size, percent)


def test_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 50)
    rng = random.Random(5)
    base, rows = prose(rng, 120).split(), []
    for i in range(220):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = prose(rng, 1)
        rows.append((i, " ".join(copy), "en", "s", ""))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows, 5, 80)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 100)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in [*range(100, 130), 200]}
