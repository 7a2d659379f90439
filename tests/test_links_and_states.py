"""Groups linked through shared keys, and the state known at a date, against plain Python."""

import datetime as dt
import random

from accountpulse.operators.asof import with_latest
from accountpulse.operators.identities import linked_groups


def test_groups_follow_chains_of_any_length(spark):
    rng = random.Random(1)
    chain = [f"c{i:03}" for i in range(300)]
    rng.shuffle(chain)
    links = [(m, f"k{i + j}") for i, m in enumerate(chain) for j in (0, 1)]
    links += [(f"r{rng.randrange(60)}", f"x{rng.randrange(45)}") for _ in range(70)] + [("alone", None), ("also", None), (None, "k1")]
    members = {m for m, _ in links if m}
    group = {m: m for m in members}
    changed = True
    while changed:
        least = {}
        for m, k in links:
            if m and k:
                least[k] = min(least.get(k, group[m]), group[m])
        after = {m: min([group[m], *(least[k] for n, k in links if n == m and k)]) for m in members}
        changed, group = after != group, after
    found = linked_groups(spark.createDataFrame(links + links[:50], "member string, key string"))
    assert sorted(map(tuple, found.collect())) == sorted(group.items())
    assert linked_groups(spark.createDataFrame([], "member string, key string")).collect() == []


def test_latest_state_up_to_each_date(spark):
    rng = random.Random(2)
    day = dt.date(2024, 1, 1)
    history = sorted({(rng.choice("abc"), day + dt.timedelta(rng.randrange(50))) for _ in range(40)})
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), day + dt.timedelta(rng.randrange(60))) for i in range(200)]
    found = with_latest(spark.createDataFrame(rows, "id long, key string, date date"),
                        spark.createDataFrame(history, "key string, date date"), "key", "date", "state").collect()
    assert {r["id"]: r["state"] and r["state"]["date"] for r in found} == {
        i: max((d for k, d in history if k == key and d <= date), default=None) for i, key, date in rows}
    assert len(found) == len(rows)
