"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_short_documents_in_one_language_stay(spark):
    rng = random.Random(1)
    letters = [chr(97 + k) for k in range(24)]
    word = lambda k: "".join(rng.choices(letters[3 * k : 3 * k + 3], k=5))
    rows = [(n, "\n".join(word(n % 8) for _ in range(30)), f"l{n % 8}") for n in range(80)]
    mixed = (80, "\n".join(word(k) for k in (0, 1, 2, 3) for _ in range(10)), None)
    docs = spark.createDataFrame([*rows, mixed], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.keep_main_language(spark, docs, "").collect()} == set(range(80))
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert corpus_pipeline.keep_main_language(spark, unlabelled, "").count() == 81


def test_similar_stage_keeps_rows_without_id_and_repeated_rows_once(spark):
    text = " ".join(f"w{k}" for k in range(30))
    other = " ".join(f"v{k}" for k in range(30))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "a"), (3, other, "a"), (None, "x y z", "a"), (None, text, "a")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, text), (0, "x y z"), (1, text), (3, other)]


# Made up for the test, not a credential.
SECRET = "password = hunter2hunter2"


def _corpus():
    """(doc_id, text, lang, tags): one odd document of each kind among good ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiounrstl", k=rng.randint(3, 8))) for _ in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=60)) + "."
    rows = [(n, prose(), "aa", {"site": "x"}) for n in range(60)]
    rows += [(60, f"{prose()} {SECRET} {prose()}", "aa", None), (61, rows[5][1], "aa", None), rows[7], (None, prose(), None, None)]
    rows += [(62, None, "aa", None), (63, "", "aa", None), (64, "too short", None, None), (65, "same words again " * 30, None, None)]
    return rows


def _written(spark, folder, rows):
    schema = "doc_id long, text string, lang string, tags map<string,string>"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_whole_pipeline_keeps_clean_documents(spark, tmp_path):
    folder = _written(spark, tmp_path, _corpus())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "tags"]
        kept[name] = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.collect())
    good = [(False, n) for n in range(62)]
    assert kept["quality"] == kept["language"] == sorted([*good, (False, 7), (True, 0)])
    assert kept["similar"] == kept["secrets"] == [*good[:61], (True, 0)]
    assert not docs.filter(F.contains("text", F.lit("hunter2"))).count()
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.collect()} == {*range(61), None}


def test_whole_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _written(spark, tmp_path, [])).count() == 0
