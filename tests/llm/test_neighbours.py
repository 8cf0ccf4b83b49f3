"""Vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm.neighbours import nearest_vectors


def test_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    vectors = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 32)) * rng.uniform(0.3, 1, (3000, 1))
    vectors[100:130] = vectors[100]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    rows += [(9000, None, "x"), (9100, [0.0] * 32, "x"), (9200, [float("nan")] * 32, "x"), (9300, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, neighbours=10, block_vectors=1000).toPandas()
    hits = 0
    for query in range(0, 3000, 100):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -scores))[:10]))
    assert len(found) == 300 and hits >= 0.95 * 300


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
