"""Keeping one row per key while rows arrive as a stream.

The row kept for a key is the greatest (or smallest) by some order columns,
then by the remaining columns in table order with NULL lowest. The choice is
a streaming aggregate of ``max``/``min`` over a struct, so Spark's state
store holds one row per key across micro-batches and restores it from the
checkpoint after a restart. Every micro-batch writes the rows of the keys it
changed to a :class:`~tablewright.streaming.batchlog.BatchLog`; the current
table is the same choice taken again over the log. Because the choice is a
maximum or minimum, rows may arrive in any order and a replayed batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.versions import first_per_key, latest_per_key
from tablewright.streaming.batchlog import BATCH_COLUMN, BatchLog, run_to_end

_KEPT = "__kept"


def keep_per_key_stream(
    stream: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    log: BatchLog,
    checkpoint: str,
    greatest: bool = True,
) -> None:
    """Run ``stream`` to its end, logging the kept row of every key that a
    micro-batch touched."""
    key, order = list(key), list(order)
    columns = stream.columns
    rest = [c for c in columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    kept = stream.groupBy(*key).agg((F.max(packed) if greatest else F.min(packed)).alias(_KEPT))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *[F.col(c) if c in key else F.col(f"{_KEPT}.{c}").alias(c) for c in columns]
        )
        log.write(rows, batch_id)

    run_to_end(kept, log_batch, checkpoint, output_mode="update")


def read_kept(
    log: BatchLog,
    schema: T.StructType,
    key: Sequence[str],
    order: Sequence[str],
    greatest: bool = True,
) -> DataFrame:
    """The current table: one row per key, chosen over everything logged."""
    rows = log.read(schema).drop(BATCH_COLUMN).select(*schema.fieldNames())
    pick = latest_per_key if greatest else first_per_key
    return pick(rows, key, order)
