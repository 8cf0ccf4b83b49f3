"""Nearest vectors by inner product, through multi-index hashing.

Vectors get binary codes: they are rotated so that the signs of the coordinates
lose as little as possible, by alternating between the signs and the best
rotation to them (iterative quantisation, fitted on a bounded sample). Codes are
split into bytes and each byte is indexed. Codes within a Hamming radius r differ
in at most r / 8 bits in one of 8 bytes, so probing each byte's index that far
retrieves every code in the radius. The vectors found are ranked by their exact
inner products.

An extra coordinate lifts all vectors to one length, which makes the largest
inner product the smallest angle. The radius is where the sample's true
neighbours end; in the whole table they are nearer still.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one group, however many vectors are alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BYTES = 8
_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Rotation to binary codes, the length all vectors are lifted to, and the
    Hamming radius to search."""

    rotation: np.ndarray
    length: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of 8 bytes. Queries have no lifting coordinate."""
        spare = np.zeros(len(vectors)) if queries else self.length**2 - (vectors**2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(spare, 0))])
        return np.packbits(lifted @ self.rotation > 0, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def fit(sample: np.ndarray, length: float, neighbours: int, rounds: int = 30, probes: int = 256) -> Codes:
    """Learn the rotation and the radius from a sample of vectors."""
    bits = 8 * _BYTES
    codes = Codes(np.random.default_rng(1).normal(size=(sample.shape[1] + 1, bits)), length, bits)
    lifted = np.column_stack([sample, np.sqrt(np.maximum(length**2 - (sample**2).sum(axis=1), 0))])
    for _ in range(rounds):
        signs = np.where(lifted @ codes.rotation > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(lifted.T @ signs, full_matrices=False)
        codes.rotation = u @ v
    if len(sample) > neighbours + 1:
        asked = sample[:probes]
        scores = asked @ sample.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argpartition(-scores, neighbours, axis=1)[:, :neighbours]
        apart = np.bitwise_count(codes.encode(asked, queries=True)[:, None] ^ codes.encode(sample)[best]).sum(axis=2)
        codes.radius = int(np.quantile(apart, 0.99))
    return codes


def search_block(codes: Codes, ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, count: int):
    """(query, id, score) arrays of each query's best vectors in a block."""
    own, wanted = codes.encode(vectors), codes.encode(queries, queries=True)
    near = [np.packbits(_BYTE_DISTANCE[:, own[:, j]] <= codes.radius // _BYTES, axis=1) for j in range(_BYTES)]
    whole, found = own.view(np.uint64).ravel(), []
    for query, code, vector in zip(asked, wanted, queries):
        probed = np.bitwise_or.reduce([near[j][code[j]] for j in range(_BYTES)])
        rows = np.flatnonzero(np.unpackbits(probed, count=len(ids)))
        rows = rows[np.bitwise_count(whole[rows] ^ code.view(np.uint64)) <= codes.radius]
        if len(rows) <= count:
            # Too few in the radius: widen it for this query until there are enough.
            apart = np.bitwise_count(whole ^ code.view(np.uint64))
            rows = np.flatnonzero(apart <= np.partition(apart, min(count, len(apart) - 1))[min(count, len(apart) - 1)])
        rows = rows[ids[rows] != query]
        scores = vectors[rows] @ vector
        if len(rows) > count:
            enough = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
            rows, scores = rows[enough], scores[enough]
        best = np.lexsort((ids[rows], -scores))[:count]
        found.append((np.full(len(best), query), ids[rows[best]], scores[best]))
    return [np.concatenate(c) for c in zip(*found)]


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 20,
    sample_vectors: int = 4096,
    block_vectors: int = 8192,
) -> DataFrame:
    """(query_id, rank, id, score): for each row with ``is_query``, the
    ``neighbours`` other rows of largest inner product, ties to the smaller id.

    Codes are fitted on the ``sample_vectors`` rows that come first by the hash
    of their id; every row is indexed. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do those of another size than
    most of the sample. Ids are unique integers. An empty table gives no rows.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & F.exists("v", lambda x: x != 0) & ~F.exists("v", bad))
    drawn = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample_vectors).toPandas()["v"]
    sizes = drawn.map(len)
    size = int(sizes.mode()[0]) if len(drawn) else 0
    rows = rows.filter(F.size("v") == size)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    total, asking, length = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    codes = fit(np.stack(drawn[sizes == size]), length, neighbours) if total else None
    known = vectors.sparkSession.sparkContext.broadcast(codes)

    blocks, query_blocks = total // block_vectors + 1, asking // block_vectors + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    indexed = rows.select("id", "v", own(blocks).alias("block"), every(query_blocks).alias("asked"))
    asked = rows.filter("asks").select("id", "v", own(query_blocks).alias("asked"), every(blocks).alias("block"))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(block) and len(queries):
            ids, query_ids = block["id"].to_numpy(), queries["id"].to_numpy()
            found = search_block(known.value, ids, _matrix(block["v"]), query_ids, _matrix(queries["v"]), neighbours)
        return pa.table(found, names=["query_id", "id", "score"])

    grouped = indexed.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked"))
    best = grouped.applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
