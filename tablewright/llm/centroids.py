"""k-means over integer vectors, exact in every digit.

Vectors and centroids pass through a Walsh-Hadamard transform, which keeps
distances up to a fixed factor and gathers much of a vector in its first, coarse
coefficients. Squared differences add up from coarse to fine; a centroid whose
sum so far exceeds the whole distance of another can't be nearest and is left
out of the finer ones. All numbers are integers, so the result depends neither
on the order of the rows nor on how they are partitioned.
"""

from __future__ import annotations

import decimal
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import work_path
from tablewright.sources.sinks import write_and_read

#: Components larger than this could leave the range of 64-bit integers.
LARGEST = 1 << 24
_BLOCK_ROWS = 4096


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, whose length is a power of two,
    with the slowest changing patterns first. Squared distances between results
    are those between the rows, times their length."""
    rows, size = vectors.shape
    found = vectors.reshape(rows, size, 1)
    while found.shape[1] > 1:
        even, odd = found[:, ::2], found[:, 1::2]
        found = np.concatenate([even + odd, even - odd], axis=2)
    # Pattern k of the transform changes sign order[k] times.
    changes = np.arange(size)
    patterns = np.array([[(i & k).bit_count() & 1 for i in range(size)] for k in changes])
    order = np.argsort(np.count_nonzero(np.diff(patterns, axis=1), axis=1))
    return found.reshape(rows, size)[:, order]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector, the
    smaller number among equally near ones."""
    size = vectors.shape[1]
    points, centres = transform(vectors), transform(centroids)
    rows = np.repeat(np.arange(len(points)), len(centres))
    numbers = np.tile(np.arange(len(centres)), len(points))
    sums = np.zeros(len(rows), np.int64)
    limit = np.full(len(points), np.iinfo(np.int64).max)
    start, end = 0, max(1, size // 8)
    while start < size:
        sums += ((points[rows, start:end] - centres[numbers, start:end]) ** 2).sum(axis=1)
        if end < size:
            if start == 0:
                # The whole distance of the centroid that leads so far.
                leading = sums.reshape(len(points), -1).argmin(axis=1)
                limit = ((points - centres[leading]) ** 2).sum(axis=1)
            open_pairs = sums <= limit[rows]
            rows, numbers, sums = rows[open_pairs], numbers[open_pairs], sums[open_pairs]
        start, end = end, min(2 * end, size)
    order = np.lexsort((numbers, sums, rows))
    first = order[np.searchsorted(rows[order], np.arange(len(points)))]
    return numbers[first], sums[first] // size


def _integers(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """(id, vector) with floor(scale * x) for each component x of the usable rows."""
    whole = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = (F.size(vector_col) == size) & F.forall(
        whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, whole).alias("vector")).filter("vector is not null")
    large = lambda x: F.raise_error(F.format_string("component %s is too large to cluster exactly", x)).cast("long")
    return rows.withColumn(
        "vector",
        F.transform("vector", lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(large(x))),
    )


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            part = batch.slice(start, _BLOCK_ROWS)
            yield part["id"], part["vector"].flatten().to_numpy().reshape(-1, size)


def cluster(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance), centroids) after ``rounds`` rounds of k-means.

    Vectors of ``size`` finite components, a power of two, take part, each
    component x as floor(``scale`` * x); other rows are left out. Centroids start
    as the vectors whose ids come first by a hash with ``seed``, rows without an
    id last and rows that share one in the order of their vectors. With fewer
    vectors than ``clusters`` there are as many centroids as vectors. A centroid
    moves to the floor of its vectors' mean and stays if it has none. ``distance``
    is squared. A scaled component of ``LARGEST`` or more is an error, as
    distances would leave the range of 64-bit integers.
    """
    rows = _integers(vectors, id_col, vector_col, size, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(by_hash.asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, size)
    kind = rows.schema["id"].dataType.simpleString()
    if not len(centroids):
        return rows.limit(0).selectExpr("id", "0 as cluster", "0L as distance").withColumnRenamed("id", id_col), centroids

    for _ in range(rounds):
        # One row per task, centroid and component, however many vectors there are.
        sums = (
            rows.mapInArrow(_sums_near(centroids), "cluster int, component int, total decimal(38,0), n long")
            .groupBy("cluster", "component")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        )
        moved = centroids.copy()
        for r in sums.collect():
            moved[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(batches, size):
            numbers, distances = nearest(matrix, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"]
            )

    assigned = write_and_read(
        rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"),
        work_path(vectors.sparkSession, "centroids", uuid.uuid4().hex),
    )
    return assigned.withColumnRenamed("id", id_col), centroids


def _sums_near(centroids: np.ndarray):
    """Adds up the vectors nearest to each centroid within a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = centroids.shape
        totals = np.zeros((count, size), object)
        counts = np.zeros(count, np.int64)
        for _, matrix in _matrices(batches, size):
            numbers, _ = nearest(matrix, centroids)
            for number in np.unique(numbers):
                own = matrix[numbers == number]
                totals[number] += own.sum(axis=0).astype(object)
                counts[number] += len(own)
        for number in np.flatnonzero(counts):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, number), pa.int32()),
                    pa.array(np.arange(size), pa.int32()),
                    pa.array([decimal.Decimal(t) for t in totals[number]], pa.decimal128(38, 0)),
                    pa.array(np.full(size, counts[number])),
                ],
                ["cluster", "component", "total", "n"],
            )

    return add
