"""Prices of the property market: an index from repeated sales, and each sale
held against comparable ones.

Both start from the cleaned sales (:func:`tablewright.plans.housing.clean`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.least_squares import levels
from tablewright.plans.housing import CLEAN_SQL, SALES, clean
from tablewright.sources.tables import read_table

#: Days before a sale whose sales are comparable.
COMPARABLE_DAYS = 365
# Days of sales that one task prices; it also reads the days before them.
_BLOCK_DAYS = 122


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(read_table(spark, tables_dir, SALES))


def _positive(price: Column) -> Column:
    """Whether a price is a finite number above 0 (NaN counts as the largest)."""
    return (price > 0) & (price < float("inf"))


def repeat_sales(cleaned: DataFrame) -> DataFrame:
    """(earlier, later, pair_count, log_ratio) per pair of quarters, given by
    their first days: how many parcels were sold in both with no sale between,
    and the sum of the logarithms of later price over earlier price.

    A pair of neighbouring sales in two quarters joins the last sale of one to
    the first of the next, so a parcel is reduced to two prices a quarter before
    its quarters are put in order.
    """
    sale = F.struct("SaleDate", "UniqueID", "SalePrice")
    quarters = (
        cleaned.filter(F.col("ParcelID").isNotNull() & _positive(F.col("SalePrice")))
        .groupBy("ParcelID", F.trunc("SaleDate", "quarter").alias("later"))
        .agg(F.min(sale).alias("first"), F.max(sale).alias("last"))
    )
    before = Window.partitionBy("ParcelID").orderBy("later")
    pairs = quarters.select(
        F.lag("later").over(before).alias("earlier"),
        "later",
        F.log(F.col("first.SalePrice") / F.lag("last.SalePrice").over(before)).alias("log_ratio"),
    )
    return (
        pairs.filter(F.col("earlier").isNotNull())
        .groupBy("earlier", "later")
        .agg(F.count(F.lit(1)).alias("pair_count"), F.sum("log_ratio").alias("log_ratio"))
    )


def price_index(cleaned: DataFrame) -> DataFrame:
    """Price level per quarter from repeated sales of the same parcels, 100 in
    the base quarter: (quarter, base_quarter, price_index, pair_count).

    Levels fit the price changes of all pairs best in least squares. Quarters
    that no chain of pairs connects have separate base quarters. The number of
    quarter pairs doesn't grow with the sales, so the fit is made on the driver.
    """
    steps = {(r["earlier"], r["later"]): (r["pair_count"], r["log_ratio"]) for r in repeat_sales(cleaned).collect()}
    counts = {}
    for pair, (count, _) in steps.items():
        for quarter in pair:
            counts[quarter] = counts.get(quarter, 0) + count
    rows = [
        (quarter, base, 100 * math.exp(level), counts[quarter]) for quarter, (base, level) in levels(steps).items()
    ]
    return cleaned.sparkSession.createDataFrame(
        rows, "quarter date, base_quarter date, price_index double, pair_count bigint"
    ).orderBy("quarter")


def price_index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index(_cleaned(spark, tables_dir))


COMPARABLES_SQL = f"""
WITH cleaned AS ({CLEAN_SQL}), found AS (
    SELECT a.UniqueID, count(b.UniqueID) AS comparable_count, quantile_cont(b.SalePrice, 0.5) AS comparable_median
    FROM cleaned a LEFT JOIN cleaned b
      ON a.PropertySplitCity = b.PropertySplitCity AND a.LandUse = b.LandUse AND b.SalePrice > 0
         AND b.SaleDate BETWEEN a.SaleDate - 365 AND a.SaleDate - 1
    GROUP BY a.UniqueID)
SELECT UniqueID, comparable_count, comparable_median,
       CASE WHEN SalePrice > 0 THEN SalePrice / comparable_median END AS price_ratio
FROM cleaned JOIN found USING (UniqueID)
"""


def _trailing_medians(rows: pd.DataFrame, days: int) -> pd.DataFrame:
    """Number and median of the prices of the ``days`` days before each day that
    is asked for. ``rows`` has (day, price, n), without a price for such days."""
    asked = np.unique(rows["day"][rows["price"].isna()])
    sales = rows.dropna(subset="price").sort_values("price")
    day, price, n = (sales[c].to_numpy() for c in ("day", "price", "n"))
    counts, medians = [], []
    for end in asked:
        up_to = np.cumsum(np.where((day < end) & (day >= end - days), n, 0))
        count = int(up_to[-1]) if len(up_to) else 0
        counts.append(count)
        if count:
            low, high = (price[np.searchsorted(up_to, rank, side="right")] for rank in ((count - 1) // 2, count // 2))
            medians.append(low + (high - low) / 2)
        else:
            medians.append(None)
    return pd.DataFrame({"day": asked, "comparable_count": counts, "comparable_median": pd.array(medians, "Float64")})


def comparables(cleaned: DataFrame, days: int = COMPARABLE_DAYS) -> DataFrame:
    """Each sale's price against the median of the sales in the same city, with
    the same land use, in the ``days`` days before it: (UniqueID,
    comparable_count, comparable_median, price_ratio).

    Sales of one city, land use and day share their comparables, so medians are
    worked out per day, from the number of sales per day and price. Days are cut
    into blocks, each with the ``days`` days before it, so a large city is spread
    over many tasks.
    """
    market = ["PropertySplitCity", "LandUse"]
    day = F.unix_date("SaleDate")
    known = cleaned.filter(F.col("PropertySplitCity").isNotNull() & F.col("LandUse").isNotNull())
    block = lambda day: F.floor(day / _BLOCK_DAYS).cast("int")
    asked = known.select(*market, day.alias("day")).distinct()
    sold = (
        known.filter((F.col("SalePrice") > 0) & ~F.isnan("SalePrice"))
        .groupBy(*market, day.alias("day"), F.col("SalePrice").alias("price"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = asked.select("*", F.lit(None).cast("double").alias("price"), F.lit(0).cast("bigint").alias("n"), block(F.col("day")).alias("block")).unionByName(
        sold.withColumn("block", F.explode(F.sequence(block(F.col("day") + 1), block(F.col("day") + days))))
    )

    def medians(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = _trailing_medians(group, days)
        found.insert(0, "LandUse", key[1])
        found.insert(0, "PropertySplitCity", key[0])
        return found

    per_day = rows.groupBy(*market, "block").applyInPandas(
        medians, "PropertySplitCity string, LandUse string, day int, comparable_count bigint, comparable_median double"
    )
    ratio = F.when(F.col("SalePrice") > 0, F.col("SalePrice") / F.col("comparable_median"))
    return (
        cleaned.withColumn("day", day)
        .join(per_day, [*market, "day"], "left")
        .select(
            "UniqueID",
            F.coalesce("comparable_count", F.lit(0)).cast("bigint").alias("comparable_count"),
            "comparable_median",
            ratio.alias("price_ratio"),
        )
    )


def comparables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparables(_cleaned(spark, tables_dir))
