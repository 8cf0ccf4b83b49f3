"""Packing documents into token sequences of one length, neighbours together.

A document's vector is its hashed token counts projected to a few dimensions.
The Hilbert curve through that space keeps near vectors near, so documents
sorted by their place on it stand beside similar ones. Their tokens, laid end
to end in that order and cut every ``length`` tokens, fill every sequence but
the last. The order is made by a range sort, and the place of each document by
adding the token counts of earlier partitions to a running count within each,
so no task holds more than its range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, row_parts, text_parts
from tablewright.llm.shingles import mixed
from tablewright.llm.tokens import encoder
from tablewright.session import work_path
from tablewright.sources.sinks import write_and_read

#: Most tokens, on average, that one task sorts and numbers.
RANGE_TOKENS = 1 << 25

_DIMENSIONS = 4
_BITS = 12


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit unsigned
    coordinates, one row per point (Skilling, "Programming the Hilbert curve",
    2004)."""
    x = points.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> b & 1
    return key


def _curve_places(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents whose tokens are ``ids``, each document from
    its position in ``first`` on."""
    noise = mixed(ids.astype(np.uint64) + np.uint64(1))
    axes = [(noise >> np.uint64(16 * d) & np.uint64(0xFFFF)).astype(np.float32) - 32767.5 for d in range(_DIMENSIONS)]
    sums = np.stack([np.add.reduceat(a, first) for a in axes], axis=1)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_key(((sums + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: (id, start, tokens, doc_tokens, sequence_id, offset).

    ``tokens`` are the piece's ids, ``start`` counts its document's ids before
    it, ``doc_tokens`` all of them with the closing ``end_id``, and ``offset``
    is the piece's place in its sequence. Sequences have no gaps; only the last
    may be shorter than ``length``. A null or empty text is the end id alone,
    repeated rows are packed each time, and an empty table gives no pieces.
    """
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        end = np.array([end_id], words.dtype).tobytes()
        for ids, texts in text_parts(batches):
            tokens = [t + end for t in words.encode(texts)]
            counts = np.array([len(t) for t in tokens]) // words.dtype.itemsize
            places = _curve_places(np.frombuffer(b"".join(tokens), words.dtype), np.cumsum(counts) - counts)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(places), pa.array(counts), pa.array(tokens, pa.binary())], ["id", "place", "n", "tokens"]
            )

    def count_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts = batch["n"].to_numpy()
            ends = before + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["part", "id", "n", "tokens"]).columns, pa.array(ends - counts)],
                ["part", "id", "n", "tokens", "before"],
            )
            before = int(ends[-1]) if len(ends) else before

    # A range sort reads its input twice, first for a sample of the keys.
    folder = work_path(docs.sparkSession, "packing", uuid.uuid4().hex)
    tokenized = write_and_read(
        rows.mapInArrow(tokenize, f"id {kind}, place long, n long, tokens binary"), f"{folder}/tokenized"
    )
    # The session's number of ranges, or more if they would grow too large.
    tokens = tokenized.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ranges = tokens // RANGE_TOKENS
    by_place = ("place", "id")
    if ranges > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        by_place = (ranges, *by_place)
    ordered = (
        tokenized.repartitionByRange(*by_place)
        .sortWithinPartitions("place", "id")
        .select(F.spark_partition_id().alias("part"), "id", "n", "tokens")
        .mapInArrow(count_before, f"part int, id {kind}, n long, tokens binary, before long")
    )
    placed = write_and_read(ordered, f"{folder}/placed")
    totals = placed.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, however many documents there are.
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer_path).dtype
        for batch in (part for rows in batches for part in row_parts(rows, rows.schema.get_field_index("tokens"))):
            index, starts, pieces = [], [], []
            at = batch["at"].to_numpy()
            for k, (tokens, begin) in enumerate(zip(batch["tokens"].to_pylist(), at.tolist())):
                ids = np.frombuffer(tokens, dtype).astype("<u4")
                cuts = [0, *range(length - begin % length, len(ids), length), len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    index.append(k)
                    starts.append(a)
                    pieces.append(ids[a:b].tobytes())
            index, starts = np.array(index, np.int64), np.array(starts, np.int64)
            place = at[index] + starts
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(index)),
                    pa.array(starts),
                    pa.array(pieces, pa.binary()),
                    batch["n"].take(pa.array(index)),
                    pa.array(place // length),
                    pa.array(place % length),
                ],
                ["id", "start", "tokens", "doc_tokens", "sequence_id", "offset"],
            )

    return (
        placed.join(F.broadcast(bases), "part")
        .select("id", "n", "tokens", (F.col("base") + F.col("before")).alias("at"))
        .mapInArrow(cut, f"id {kind}, start long, tokens binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )
