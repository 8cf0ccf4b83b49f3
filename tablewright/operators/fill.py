"""Filling missing values from other rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DONOR = "__donor_value"
_DONOR_KEY = "__donor_key"


def group_donors(df: DataFrame, key: str, column: str) -> DataFrame:
    """One row per non-NULL key having a non-NULL value: the smallest value.

    The minimum combines on the map side, so a key with very many rows adds
    only one row per task to the shuffle.
    """
    return (
        df.filter(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(F.col(key).alias(_DONOR_KEY))
        .agg(F.min(column).alias(_DONOR))
    )


def fill_from_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULLs of ``column`` with the smallest non-NULL value among rows
    with exactly the same ``key``.

    Rows with a NULL key are never filled, nor are empty strings. The row
    count and columns are unchanged, and filling twice changes nothing.

    Only rows that lack a value are joined with the donors; rows that have
    one pass through without a shuffle. A key holding a large share of the
    rows therefore adds only its missing-value rows to the join, plus one
    partial donor row per task.
    """
    donors = group_donors(df, key, column)
    present = df.filter(F.col(column).isNotNull())
    missing = df.filter(F.col(column).isNull())
    joined = missing.join(donors, F.col(key) == F.col(_DONOR_KEY), "left")
    filled = joined.select(
        *[
            F.coalesce(F.col(column), F.col(_DONOR)).alias(column) if c == column else F.col(c)
            for c in df.columns
        ]
    )
    return present.unionByName(filled)
