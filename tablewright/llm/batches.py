"""Arrow batches of (id, text) rows cut into parts of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once. The words and arrays made from it take many times its size.
PART_BYTES = 1 << 19


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def row_parts(batch: pa.RecordBatch, column: int, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``part_bytes`` in a column of texts or bytes.
    A longer value makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_parts(
    batches: Iterable[pa.RecordBatch], part_bytes: int = PART_BYTES
) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(ids, texts) parts of about ``part_bytes`` of text, in row order.

    The first column is the id and the last the text. A longer text makes a
    part of its own, so no text is cut.
    """
    for batch in batches:
        last = batch.num_columns - 1
        for part in row_parts(batch, last, part_bytes):
            yield part.column(0), part.column(last).to_pylist()


def keep_by_text(
    docs: DataFrame, text_col: str, keeps: Callable[[list[str | None]], Sequence[bool]], part_bytes: int = PART_BYTES
) -> DataFrame:
    """The documents, with all their columns, whose text ``keeps`` marks as true.

    Each batch of rows goes to Python once and comes back filtered, in parts.
    """
    position = docs.columns.index(text_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_parts(batch, position, part_bytes):
                yield part.filter(pa.array(keeps(part.column(position).to_pylist()), pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
