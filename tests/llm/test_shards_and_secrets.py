import random
import re

from accountpulse.llm.secrets import KINDS, find_secrets, masked
from accountpulse.llm.shards import document_shards, first_map, load_map, rebalanced, save_map
from tests.llm._texts import SCHEMA, odd_rows, prose


def test_shards_are_even_and_numbered_without_gaps(spark, data_dir):
    rows = document_shards(spark, f"{data_dir}/sf0.01").collect()
    loads = {}
    for r in rows:
        loads.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in part) for part in loads.values()]
    assert len(rows) == 1000 and sorted(loads) == list(range(16)) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in loads.values())


def test_rebalancing_moves_little_and_versions_stay(spark, scratch):
    rng = random.Random(1)
    sizes = [rng.randint(0, 1000) for _ in range(512)]
    first = first_map(sizes, 4)
    more, fewer = rebalanced(first, sizes, 5), rebalanced(first, sizes, 3)
    loads = [sum(s for s, shard in zip(sizes, more.shard_of, strict=True) if shard == i) for i in range(5)]
    moved = sum(s for s, a, b in zip(sizes, first.shard_of, more.shard_of, strict=True) if a != b)
    assert max(loads) < 1.02 * min(loads) and moved < 0.25 * sum(sizes) and set(fewer.shard_of) == {0, 1, 2}
    save_map(spark, first, scratch + "/map")
    save_map(spark, more, scratch + "/map")
    assert load_map(spark, scratch + "/map") == more and load_map(spark, scratch + "/map", 1) == first


def test_a_stored_map_is_edited_by_the_next_run(spark, data_dir, scratch):
    first, second, third = ({r["doc_id"]: r["shard"] for r in document_shards(spark, f"{data_dir}/sf0.01", shards, scratch + "/maps").collect()}
                            for shards in (4, 4, 5))
    assert second == first and load_map(spark, scratch + "/maps").version == 3
    assert set(third.values()) == set(range(5)) and sum(third[i] != first[i] for i in first) < 0.3 * len(first)


def test_secrets_of_rows_with_one_id(spark):
    rows = [(1, f"{'é' * n} {OWN[:-1]}{n}", "", f"owner{n}", "") for n in range(3)] + [(None, OWN, None, None, "")]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["end"]) for r in found) == [(0, 0, 20), (1, 1, 21), (1, 2, 22), (1, 3, 23)]
    copies = spark.createDataFrame([(i, OWN, "", "one owner", "") for i in range(101)], SCHEMA)
    assert not any(r["live"] for r in find_secrets(copies).collect()) and all(r["live"] for r in find_secrets(copies.limit(100)).collect())


# Made-up credentials for the test.
OWN, COPIED = "AKIA" + "Q7ZP2M4N8XKTB3WL", "0123456789abcdef" * 3


def test_secrets_stand_where_a_pattern_search_finds_them(spark):
    texts = [f"é Token: '{COPIED}' x", f"{OWN}{OWN} password=short api_key = abcdefgh", f"token: token = abcdefgh {COPIED}", f"{COPIED}",
             "ghp_" + "a1B2" * 6]
    rows = odd_rows(50) + [(i, t, "", f"owner{i}", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_secrets(docs).collect()
    expected = {(i, kind, *m.span()) for i, t, *_ in rows for kind, pattern, group, least in KINDS
                for m in re.finditer(pattern, t or "") if len(m[group]) >= least}
    assert {(r["doc_id"], r["kind"], r["start"], r["end"]) for r in found} == expected
    assert {r["live"] for r in found if r["kind"] == "hex"} == {False} and all(r["live"] for r in found if r["kind"] == "access")
    after = {r["doc_id"]: r["text"] for r in masked(docs, find_secrets(docs)).collect()}
    assert after[1] == "[SECRET] password=short [SECRET]" and after[3] == COPIED and len(after) == len(rows)
    assert all(after[r[0]] == r[1] for r in odd_rows(50))
    assert find_secrets(docs.where("false")).collect() == []
