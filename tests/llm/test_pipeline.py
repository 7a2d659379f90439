import random

import corpus_pipeline
from tests.llm._texts import SCHEMA, odd_rows, prose


def test_stages_pass_on_what_the_last_one_kept(spark, data_dir):
    tokens = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert tokens.columns == ["doc_id", "tokens"] and 150 < tokens.count() < 200


def test_every_stage_takes_odd_and_empty_tables(spark, data_dir):
    docs = spark.createDataFrame(odd_rows(0), SCHEMA).selectExpr("doc_id", "text", "'en' AS lang", "source", "score AS tokens")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() <= docs.count()
        assert stage(spark, docs.where("false"), f"{data_dir}/sf0.001").count() == 0


def test_columns_named_like_results_pass_unchanged(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id", "text", "lang", "source", "'mine' AS score", "7 AS lang_pred")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select("score", "lang_pred").distinct().collect()] == [("mine", 7)]


def test_documents_without_any_language_label_stay(spark, data_dir):
    docs = spark.createDataFrame(odd_rows(0), SCHEMA)
    assert docs.where("lang IS NOT NULL").count() == 0
    kept = corpus_pipeline.keep_known_languages(spark, docs, f"{data_dir}/sf0.001").collect()
    assert {r["doc_id"] for r in kept} == {3, 4, 6, 7}


def test_unknown_languages_and_random_letters_are_dropped(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    polish = ("Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem "
              "i sumieniem i powinni postępować wobec innych w duchu braterstwa.")
    letters = prose(random.Random(8), 300, "abcdefghijklmnopqrstuvwxyz")
    strange = spark.createDataFrame([(-1, polish, None), (-2, letters, None), (-3, polish * 20, None)], docs.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(strange), folder).select("doc_id").collect()}
    with_letters = {r["doc_id"] for r in docs.where(r"text RLIKE '\\p{L}'").select("doc_id").collect()}
    assert kept == with_letters


def test_rows_without_an_id_and_repeated_rows(spark, data_dir):
    folder, rng = f"{data_dir}/sf0.001", random.Random(4)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("size(split(text, ' ')) > 20").first()["text"]
    # Made-up credentials for the test.
    secrets = ["AKIA" + "Q7ZP2M4N8XKTB3WL", "AKIA" + "R8YQ3N5P9WJSC4VM"]
    a, b, c = (prose(rng, 40) for _ in range(3))
    rows = [(None, a), (None, a), (7, b), (7, b), (7, c), (5, c), (None, c), *((None, f"{prose(rng, 30)} {s}") for s in secrets), (None, item)]
    docs = spark.createDataFrame([(i, t, "en", f"owner{n}", "") for n, (i, t) in enumerate(rows)], SCHEMA)
    one = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in one.collect()) == sorted(
        [(0, a), (7, b), (5, c), *((0, t) for _, t in rows[7:])])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, one, folder)
    assert clean.count() == 5 and clean.where(clean.text == item).count() == 0
    texts = [r["text"] for r in corpus_pipeline.mask_live_secrets(spark, clean, folder).collect()]
    assert len(texts) == 5 and sum(t.endswith(" [SECRET]") for t in texts) == 2 and not any("AKIA" in t for t in texts)
