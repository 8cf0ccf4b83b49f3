"""Choosing one row per key: latest version, first row, and row numbering.

Picking a row per key is written as an aggregate of a struct instead of a
window: ``max(struct(order..., rest...))`` combines on the map side, so a key
that holds a large share of the rows is reduced inside each task before the
shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PICK = "__picked"
_BUCKET = "__bucket"
_KEY = "__key"
_LOCAL = "__local_number"
_OFFSET = "__offset"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], greatest: bool) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if greatest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias(_PICK))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``; ties go to the row greatest
    in the remaining columns in table order, with NULL lowest.

    Exact repeats collapse into one row. Keys are compared exactly, NULLs
    equal to each other.
    """
    return _pick(df, keys, order, greatest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (then by the remaining
    columns, NULL lowest). Keys compare exactly, NULLs equal to each other."""
    return _pick(df, keys, order, greatest=False)


def number_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each key in ascending ``order``, which
    must be numeric. NULL keys form one group and NULL orders come first;
    ties in ``order`` are numbered in no particular order. The result is a
    bigint.

    A key holding a large share of the rows is not numbered in one task:
    the order is cut into ``buckets`` ranges of about as many rows each (by
    default the number of shuffle partitions) and rows are numbered per (key,
    bucket), so such a key is spread over many tasks. Each bucket then adds
    the number of rows of its key in earlier buckets. Those counts have one
    row per (key, bucket) present; the window that sums them holds one
    key's buckets at a time, at most ``buckets + 1`` rows. The bucket is a
    plain function of the row, so recomputing any part of the plan gives
    the same buckets.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    o = F.col(order)
    cuts = df.agg(F.percentile_approx(order, [k / n for k in range(1, n)] or [1.0])).first()[0]
    passed = F.filter(F.lit(sorted(set(cuts or [0]))), lambda cut: cut < o)
    bucket = F.when(o.isNull(), F.lit(-1)).otherwise(F.size(passed))
    # One struct column holds the key: struct equality treats NULL fields as
    # equal, so the join below is a plain equi-join on the same columns the
    # window is partitioned by, and the numbered rows are not shuffled again.
    bucketed = df.withColumns({_KEY: F.struct(*keys), _BUCKET: bucket})
    local = Window.partitionBy(_KEY, _BUCKET).orderBy(o.asc_nulls_first())
    numbered = bucketed.withColumn(_LOCAL, F.row_number().over(local).cast("bigint"))

    counts = numbered.groupBy(_KEY, _BUCKET).agg(F.max(_LOCAL).alias("__rows"))
    earlier = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _KEY, _BUCKET, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(_OFFSET)
    )
    joined = numbered.join(offsets, [_KEY, _BUCKET], "inner")
    return joined.select(
        *df.columns, (F.col(_LOCAL) + F.col(_OFFSET)).cast("bigint").alias(name)
    )
