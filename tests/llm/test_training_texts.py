"""Rearranged texts, token counts and centroids against plain re-computations,
on small made-up rows with nulls, odd texts, repeats and clashing names.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import centroids, fill_in_middle, queries, token_counts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t ", "a", "a b\x85c  ", "é" * 9000, "x " * 9000, "İß ΑΣ \x1c <|endoftext|> 中😀\0 <|endoftext|>", "has <S> in it", "same", "same"]


def _texts():
    rng = random.Random(1)
    letters = [*"abcdetn   '.,\n12é中😀", "'ll", "  "]
    return [*ODD, *("".join(rng.choices(letters, k=rng.randint(0, 400))) for _ in range(300))]


def _documents(spark, texts):
    rows = [(n, t, "x", 1, "y") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, units int, block string")


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected_arrangement(doc_id, text):
    units = UNIT.findall(text)
    digest = _digest(f"42:{doc_id}")
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_between_words_and_can_be_restored(spark):
    texts = _texts()
    found = fill_in_middle.rearrange(_documents(spark, texts))
    rows = found.withColumn("original", fill_in_middle.restored(F.col("text"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "spm", "psm"}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:] == (*_expected_arrangement(row["doc_id"], text), text)
    assert fill_in_middle.rearrange(_documents(spark, [])).count() == 0


@pytest.mark.parametrize("block_bytes", [1, 3, 64])
def test_every_cut_is_found_whatever_the_block_size(block_bytes):
    for text in map(str, _texts()[7:40]):
        text = text[:300]
        units = UNIT.findall(text)
        blocks = fill_in_middle.TextBlocks(text.encode(), block_bytes)
        assert (blocks.units, blocks.characters) == (len(units), len(text))
        for n in range(len(units) + 1):
            before = "".join(units[:n])
            assert blocks.after(n) == (len(before.encode()), len(before))


def test_token_counts_equal_the_library(spark):
    texts, path = _texts(), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(_documents(spark, texts).repartition(3), path, block_bytes=4000).collect()
    expected = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert [tuple(r)[1:] for r in sorted(found)] == expected
    assert "".join(token_counts.pre_tokens(path)(texts[8])) == texts[8]
    assert token_counts.count_tokens(_documents(spark, []), path).count() == 0
    assert token_counts.count_tokens(_documents(spark, [None, ""]), path).count() == 2


def _plain_clusters(vectors, clusters=16, rounds=3):
    """k-means in Python's own integers; ``vectors`` by id."""
    scaled = {n: [int(np.floor(64 * float(x))) for x in v] for n, v in vectors}
    order = sorted(scaled, key=lambda n: _digest(f"1:{n}"))
    centres = [scaled[n] for n in order[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = {k: [] for k in range(len(centres))}
        for v in scaled.values():
            own[closest(v)[1]].append(v)
        centres = [[sum(x) // len(x) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centres)]
    return {n: closest(v)[::-1] for n, v in scaled.items()}, centres


def test_clusters_equal_plain_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(2)
    hills = rng.normal(size=(10, 64)) * 2
    vectors = (hills[rng.integers(0, 10, 400)] + rng.normal(size=(400, 64)) * rng.uniform(0, 1, (400, 1))).astype("float32")
    vectors[50:90] = vectors[50]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    unusable = [None, [], [1.0], [0.0] * 65, [float("nan")] * 64, [float("inf")] * 64, [None] * 64]
    rows += [(1000 + n, v, "x") for n, v in enumerate(unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centres = _plain_clusters(enumerate(vectors))
    found = {r["vec_id"]: r for r in queries.centroids_report(spark, str(tmp_path)).collect()}
    assert {n: (r["cluster"], r["distance"]) for n, r in found.items()} == expected
    inertia = Counter()
    for number, distance in expected.values():
        inertia[number] += distance
    for row in found.values():
        assert row["cluster_inertia"] == inertia[row["cluster"]] and row["inertia"] == inertia.total()
        assert row["centroid_sha256"] == _digest(",".join(map(str, centres[row["cluster"]])))


def test_few_and_no_vectors_and_rows_without_id(spark):
    rows = [(None, [1.0] * 64), (None, [5.0] * 64), (3, [1.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assigned, centres = centroids.cluster(table)
    assert len(centres) == 3 and {r["distance"] for r in assigned.collect()} == {0}
    assigned, centres = centroids.cluster(table.limit(0))
    assert assigned.count() == 0 and len(centres) == 0


def test_transform_keeps_distances():
    vectors = np.random.default_rng(3).integers(-(1 << 23), 1 << 23, (50, 64))
    assert (centroids.transform(vectors) ** 2).sum(axis=1).tolist() == [64 * sum(int(x) ** 2 for x in v) for v in vectors]
