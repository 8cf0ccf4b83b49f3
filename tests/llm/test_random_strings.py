"""Recall and false alarms of the search for random strings."""

import random
import string

from pyspark.sql import functions as F

from tablewright.llm.secrets import find_secrets

WORDS = "system number government people information company history research different important including following".split()


def test_random_keys_are_found_among_paths_and_names(spark):
    # Made-up keys, drawn at random per alphabet, in texts with many long paths.
    draw = random.Random(7)
    alphabets = {
        "lower": string.ascii_lowercase,
        "upper": string.ascii_uppercase,
        "base32": string.ascii_uppercase + "234567",
        "base64": string.ascii_letters + string.digits + "+/",
    }
    rows = []
    for kind, alphabet in alphabets.items():
        for _ in range(50):
            before = " ".join("/".join(draw.choices(WORDS, k=4)) for _ in range(20)) + " "
            rows.append((kind, len(before), before + "".join(draw.choices(alphabet, k=32)) + " end"))
    docs = spark.createDataFrame(rows, "kind string, start int, text string").withColumn("key", F.struct("kind", "start", "text"))
    found = find_secrets(docs, "key").select(
        "key.kind",
        F.exists("spans", lambda s: s["start"] == F.col("key.start")).cast("int").alias("hit"),
        F.size(F.filter("spans", lambda s: s["start"] < F.col("key.start"))).alias("false"),
    )
    for r in found.groupBy("kind").agg(F.avg("hit").alias("recall"), F.sum("false").alias("false")).collect():
        assert r["recall"] >= 0.85 and r["false"] == 0, r


def test_long_words_and_numbers_are_no_secrets(spark):
    texts = [
        "internationalizationlayer",
        "RECHTSSCHUTZVERSICHERUNGSGESELLSCHAFTEN",
        "abcdefghijklmnopqrstuvwxyz",
        "zzzzzzzzzzzzzzzzzzzzzzzz",
        "AbstractSingletonProxyFactoryBean",
        "usr/share/doc/packages/readme-first",
        "20230101120000202301",
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert find_secrets(docs).filter(F.size("spans") > 0).collect() == []
