import random

from pyspark.sql import functions as F

from accountpulse.llm.languages import document_languages, fit_language_filter, predict_language
from accountpulse.llm.quality import judge_quality, rule_statistics, sampled
from tests.llm._texts import SCHEMA, odd_rows, prose


def test_held_out_accuracy_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts_have_a_defined_language(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40, "abcde"), "aa", "s", "") for i in range(20)] + [(50 + i, prose(rng, 40, "vwxyz"), "zz", "s", "") for i in range(20)]
    docs = spark.createDataFrame(rows + odd_rows(100), SCHEMA)
    found = {r["doc_id"]: r for r in predict_language(docs, fit_language_filter(docs)).collect()}
    assert len(found) == docs.count()
    assert all(found[r[0]]["lang_pred"] == r[2] and 0 <= found[r[0]]["score"] <= 1 for r in rows)
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 105)] == ["und"] * 4
    nothing = predict_language(docs, fit_language_filter(docs.where("false")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_more_languages_than_one_filter_holds(spark):
    rng = random.Random(7)
    alphabets = ["".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 5)) for _ in range(150)]
    rows = [(2 * i + k, prose(rng, 60, letters), f"l{i:03}", "s", "") for i, letters in enumerate(alphabets) for k in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_language_filter(docs)
    found = predict_language(docs, model).collect()
    assert len(model.languages) == 150 and len(found) == 300
    assert all(r["lang"] == r["lang_pred"] for r in found)


def by_hand(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_rule_statistics_equal_a_count_by_hand(spark):
    rng = random.Random(2)
    rows = odd_rows(0) + [(100 + i, "\n".join(rng.choices(["a b c d e f", "a b c | é#", "", " ", prose(rng, 7)], k=rng.randint(1, 9))), "", "", "")
                          for i in range(60)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rule_statistics(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r[0]: by_hand(r[1]) for r in rows}


def test_forest_rejects_what_labels_call_bad(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs, labels).where("NOT base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.985 and kept[0] < 0.3


def test_quality_without_documents_or_labels(spark):
    docs = spark.createDataFrame(odd_rows(0), SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality long")
    assert judge_quality(docs.where("false"), labels).collect() == []
    assert not any(r["kept"] for r in judge_quality(docs, labels).collect())


def test_samples_of_any_share_are_drawn(spark):
    rows = spark.range(2_000_000)
    for share in (1.0, 0.1, 5e-5):
        deviation = (2_000_000 * share * (1 - share)) ** 0.5
        assert abs(rows.where(sampled(share, "id")).count() - share * 2_000_000) <= 4 * deviation
    # One of 10 ** 12 rows is still 9,007 of all hashes: no share of a table is rounded to nothing.
    assert "9007" in str(sampled(1e-12, "id"))
