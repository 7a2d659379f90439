import random
import re
from collections import Counter

from accountpulse.llm.spelling import LETTERS, PARTS, near_words, signatures, spelling_variants
from tests.llm._texts import SCHEMA, odd_rows


def one_apart(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying all places."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b))) if len(b) == len(a) + 1 else False


def expected(texts, least=6, times=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts for w in re.findall(LETTERS, (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= least and k >= 5}
    near = {w: sorted((-n[o], o) for o in n if one_apart(w, o)) for w in n}
    form = {w: own[0][1] if own and -own[0][0] >= times * n[w] else None for w, own in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def edited(rng: random.Random, word: str) -> str:
    i, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:i] + ("" if kind == 0 else rng.choice("abßé")) + word[i + (kind != 1):]


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("abé", k=rng.randint(6, 12)))
        other = edited(rng, word)
        if len(other) >= 6:
            assert set(signatures(word, 3)) & set(signatures(other, 3))
    assert len(signatures("letter", 3)) == PARTS * (PARTS - 1)


def test_forms_and_roots_against_all_pairs(spark):
    rng = random.Random(3)
    texts = [r[1] for r in odd_rows(0)]
    for _ in range(12):
        word, n = "".join(rng.choices("abcdé", k=rng.randint(6, 9))), 700
        while n >= 4:  # a chain of ever rarer misspellings
            texts.append(" ".join(rng.choice([word, word.capitalize()]) for _ in range(n)))
            texts.append(f"1{edited(rng, word)}-" * (n // 6))
            word, n = edited(rng, word), n // 5
    texts += ["y" * 3000 + " "] * 5 + ["y" * 2999 + "."] * 30 + ["aaaaaa aaaaaaa"] * 6
    rows = [(i, t, None, None, "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("score", "word")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert sum(r[0] != r[1] for r in found.values() if r[0]) > 10
    assert spelling_variants(docs.where("false")).collect() == []


def test_no_table_of_words_is_broadcast(spark, tmp_path):
    path = str(tmp_path / "words")
    spark.createDataFrame([("letter", 30), ("lettar", 5)], "word string, n long").write.parquet(path)
    near = near_words(spark.read.parquet(path), 6)
    variants = spelling_variants(spark.createDataFrame([("letter " * 30 + "lettar " * 5,)], "text string"))
    for found in (near, variants):
        assert found.count() == 2
        assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()
