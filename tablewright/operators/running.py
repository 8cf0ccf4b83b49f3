"""Running totals over ordered keys.

A running sum over rows is computed in two steps: the values are first
summed per (partition, order value), which combines on the map side; the
window then runs over those per-step totals, whose number per partition is
bounded by the number of distinct order values (days, for daily series)
rather than by the number of rows. The totals are joined back to the rows.
Equal order values share one total, as SQL's default RANGE frame gives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEP_SUM = "__step_sum"


def step_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    name: str,
) -> DataFrame:
    """One row per (partition, order value) with the running sum ``name`` of
    ``value`` over that partition up to and including the order value.

    NULL values are skipped; the total is NULL until a value appears.
    """
    steps = df.groupBy(*partition_by, order_by).agg(F.sum(value).alias(_STEP_SUM))
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return steps.select(*partition_by, order_by, F.sum(_STEP_SUM).over(w).alias(name))


def with_running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same partition whose
    order value is at or before this row's. Ties share one total."""
    keys = list(partition_by) + [order_by]
    totals = step_running_totals(df, partition_by, order_by, value, name)
    renamed = totals.select(*[F.col(k).alias(f"__rt_{k}") for k in keys], name)
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__rt_{k}"))
        cond = eq if cond is None else cond & eq
    joined = df.join(renamed, cond, "inner")
    return joined.select(*df.columns, name)
