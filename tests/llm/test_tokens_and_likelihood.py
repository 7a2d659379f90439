import math
import os
import random

import pytest

from accountpulse.llm.likelihood import expected_uses, first_model, long_word, most_frequent, score_texts, word_scores
from accountpulse.llm.tokens import PATTERN, decode, encode, encoder, read_ranks, stitched
from tests.llm._texts import SCHEMA, odd_rows, prose


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_chunks_give_the_same_ids_and_bytes_as_whole_texts(spark, ranks):
    rng = random.Random(4)
    rows = odd_rows(0) + [(100 + i, prose(rng, 150) + "   \n\n it's 12 " + "ab" * i, "", "", "") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = encode(docs, ranks, chunk=300, overlap=40)
    ids = encoder(ranks)
    assert {r["doc_id"]: r["tokens"] for r in encoded.collect()} == {r[0]: ids(r[1] or "") for r in rows}
    assert {r["doc_id"]: bytes(r["bytes"]) for r in decode(encoded, ranks).collect()} == {r[0]: (r[1] or "").encode() for r in rows}
    assert encode(docs.where("false"), ranks).collect() == []


def test_stitching_random_texts():
    import regex
    split, rng = regex.compile(PATTERN).findall, random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["a", " ", "  ", "\n", "'s", "1", "!", "é", "bcd", "\t"], k=rng.randint(1, 60)))
        step, overlap = rng.randint(3, 12), rng.randint(1, 6)
        assert stitched([text[i:i + step + overlap] for i in range(0, len(text), step)], step, split) == split(text)


def all_ways(scores, word):
    """Probability of a word by listing every way to cut it."""
    return 1.0 if not word else sum(math.exp(scores[word[:i]]) * all_ways(scores, word[i:])
                                    for i in range(1, len(word) + 1) if word[:i] in scores)


def test_word_scores_sum_over_every_segmentation(ranks):
    import pyarrow as pa
    model = first_model(ranks)
    scores = dict(zip(model.pieces, model.scores.tolist(), strict=True))
    words = ["a", "the", "nations", "é", "x1-y", "thereof"]
    expected = [math.log(all_ways(scores, b" " + w.encode())) for w in words]
    assert word_scores(model, pa.array(words)).tolist() == pytest.approx(expected, rel=1e-9)
    assert [long_word(model, w.encode()) for w in words] == pytest.approx(expected, rel=1e-9)
    longest = [p for p in model.pieces if len(p) > 16 and p.startswith(b" ") and p.strip().isalpha()]
    assert longest
    for piece in longest:
        word = piece[1:].decode()
        assert word_scores(model, pa.array([word]))[0] == pytest.approx(long_word(model, piece[1:]), rel=1e-9)
        assert word_scores(model, pa.array([word]))[0] > scores[piece]


def test_long_words_are_learned_from_whole(ranks):
    import numpy as np
    import pyarrow as pa
    from accountpulse.llm import likelihood
    model = first_model(ranks)
    words, counts = pa.array(["the", "über", "internationalisation", "x1-y"]), np.array([5, 1, 3, 2])
    uses = expected_uses(model, words, counts)
    alone = np.zeros(len(uses))
    for word, n in zip(words.to_pylist(), counts.tolist(), strict=True):
        long_word(model, word.encode(), alone, n)
    assert alone == pytest.approx(uses, rel=1e-6, abs=1e-12)
    letters = "a" * (likelihood.MANY_BYTES + 2000) + "é"
    whole = expected_uses(model, pa.array([letters]), np.array([2]))
    assert sum(n * len(p) for n, p in zip(whole, model.pieces, strict=True)) == pytest.approx(2 * (len(letters.encode()) + 1))


def test_most_frequent_words_are_all_above_one_count(spark):
    rng = random.Random(3)
    counts = [int(1.5 ** rng.uniform(0, 30)) for _ in range(500)]
    words = spark.createDataFrame(list(enumerate(counts)), "word long, n long")
    for limit in (0, 10, 200, 500):
        found = sorted(r["n"] for r in most_frequent(words, limit).collect())
        assert len(found) <= limit and found == sorted(counts)[len(counts) - len(found):]
    assert len(found) == 500


def test_base_scores_equal_a_count_by_hand(spark, ranks):
    rng = random.Random(6)
    rows = odd_rows(0) + [(100 + i, prose(rng, 30, "abc"), "", "", "") for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id % 3 <> 0 AS learned")
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = {}
    for key, found in tokens.items():
        for t in found if key % 3 else ():
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for r in score_texts(docs, ranks).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own))
        assert r["score"] < 0
    assert score_texts(docs.where("false"), ranks).collect() == []
