"""Profiling: column completeness, numeric summaries and equal-width
histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.quantiles import Range, order_statistics

_FLOATS = (T.DoubleType, T.FloatType)


def _present(df: DataFrame, name: str, nan_as_missing: bool):
    c = F.col(name)
    if nan_as_missing and isinstance(df.schema[name].dataType, _FLOATS):
        return F.when(~F.isnan(c), c)
    return c


def profile_columns(
    df: DataFrame, columns: Sequence[str] | None = None, nan_as_missing: bool = False
) -> DataFrame:
    """One row per column: name, Spark type in simple form, number of present
    values and number of rows. All counts come from one aggregate, so the
    table is read once whatever the number of columns."""
    columns = list(columns) if columns is not None else list(df.columns)
    types = dict(df.dtypes)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_present(df, c, nan_as_missing)).alias(f"__c{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"__c{i}").alias("non_null_count"),
            F.col("__rows").alias("row_count"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*entries)))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, quartiles and maximum
    of each column's non-NULL values, one row per column.

    Quartiles interpolate linearly between order statistics (position
    ``q * (n - 1)``), which :mod:`tablewright.operators.quantiles` finds
    without gathering a column in one task. A column without values gets count 0
    and NULL elsewhere.
    """
    values = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")
                    )
                    for c in columns
                ]
            )
        )
    )
    stats = {
        r["column_name"]: r
        for r in values.groupBy("column_name")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .collect()
    }
    places = {name: [q * (r["count"] - 1) for q in (0.25, 0.5, 0.75)] for name, r in stats.items() if r["count"]}
    wanted = {
        Range(name, stats[name]["min"], stats[name]["max"], 0, stats[name]["count"]): sorted(
            {end for place in own for end in (math.floor(place), math.ceil(place))}
        )
        for name, own in places.items()
    }
    found = order_statistics(values, wanted)

    def quartile(name: str, place: float) -> float:
        low, high = found[name, math.floor(place)], found[name, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    rows = []
    for name, r in stats.items():
        quartiles = [quartile(name, place) for place in places[name]] if name in places else [None] * 3
        rows.append((name, r["count"], r["mean"], r["std"], r["min"], *quartiles, r["max"]))
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    )


def histogram_bounds(df: DataFrame, column: str) -> tuple[float, float]:
    """Range of an equal-width histogram: minimum and maximum of the non-NULL
    values, widened by 0.5 each way when they are equal, 0 to 1 when there
    are none. Only these two numbers reach the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts of non-NULL values in ``bins`` equal-width bins.

    Bin ``i`` spans ``lo + i*w`` to ``lo + (i+1)*w`` with ``w = (hi - lo)/bins``;
    the last upper edge is ``hi`` and the last bin is closed. A value's bin is
    the number of inner edges at or below it. Empty bins are listed with 0.
    Columns: bin int, lower double, upper double, count bigint.
    """
    lo, hi = histogram_bounds(df, column)
    width = (hi - lo) / bins
    value = F.col(column).cast("double")
    inner_edges = [lo + k * width for k in range(1, bins)]
    bin_of = sum((value >= F.lit(e)).cast("int") for e in inner_edges) if inner_edges else F.lit(0)
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(bin_of.alias("__bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(width)).alias("lower"),
        F.when(F.col("id") == bins - 1, F.lit(hi))
        .otherwise(F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(width))
        .alias("upper"),
    )
    return (
        edges.join(counts, edges["bin"] == counts["__bin"], "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("bin")
    )
