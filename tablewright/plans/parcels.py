"""A register of parcels from their sales, and tax assessments against prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import is_not_blank
from tablewright.operators.quantiles import median_per_key
from tablewright.plans.housing import _PROPERTY_SPLIT_SQL, SALES, dedupe, fill_address, split_property
from tablewright.session import input_work_path
from tablewright.sources.sinks import write_and_read
from tablewright.sources.tables import read_table, table_path

_KEPT_SQL = """
WITH filled AS (
    SELECT s.*, coalesce(s.PropertyAddress, d.address) AS filled_address
    FROM housing_sales s LEFT JOIN (SELECT ParcelID, min(PropertyAddress) AS address FROM housing_sales GROUP BY ParcelID) d
      ON s.ParcelID = d.ParcelID
), kept AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY ParcelID, filled_address, SalePrice, LegalReference ORDER BY UniqueID) = 1
)
"""


def kept_sales(sales: DataFrame) -> DataFrame:
    """The sales that the cleanup keeps, with all columns as they were recorded."""
    recorded = sales.withColumn("recorded_address", F.col("PropertyAddress"))
    kept = dedupe(fill_address(recorded))
    return kept.withColumn("PropertyAddress", F.col("recorded_address")).drop("recorded_address")


# Columns that have the latest value known, each on its own.
_BUILDING = ["LandUse", "TaxDistrict", "Acreage", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]
_SALE_ORDER = ["SaleDate", "UniqueID"]
#: Columns taken together from the latest sale in which the first one is known.
_TOGETHER = [["OwnerName", "OwnerAddress"], ["TotalValue", "LandValue", "BuildingValue"], *[[c] for c in _BUILDING]]


def _latest_known_sql(column: str, known: str) -> str:
    return f"first({column} ORDER BY SaleDate DESC, UniqueID DESC) FILTER (WHERE {known} IS NOT NULL) AS {column}"


PARCEL_REGISTER_SQL = f"""{_KEPT_SQL}, addresses AS (
    SELECT ParcelID, PropertyAddress, count(*) AS n FROM kept WHERE trim(PropertyAddress) <> '' GROUP BY ALL
), usual AS (
    SELECT *, {_PROPERTY_SPLIT_SQL} FROM addresses
    QUALIFY row_number() OVER (PARTITION BY ParcelID ORDER BY n DESC, PropertyAddress) = 1
), latest AS (
    SELECT ParcelID, count(*) AS sale_count, max(SaleDate)::DATE AS last_sale_date,
           first(SalePrice ORDER BY SaleDate DESC, UniqueID DESC) AS SalePrice,
           {", ".join(_latest_known_sql(c, group[0]) for group in _TOGETHER for c in group)}
    FROM kept WHERE ParcelID IS NOT NULL GROUP BY ParcelID
)
SELECT ParcelID, PropertyAddress, PropertySplitAddress, PropertySplitCity, latest.* EXCLUDE (ParcelID)
FROM latest LEFT JOIN usual USING (ParcelID)
"""


def parcel_register(sales: DataFrame) -> DataFrame:
    """One row per parcel: its most frequent address, number of sales, last sale and
    price, and the latest known owner, assessment and building data.

    Sales are reduced per parcel and address first and per parcel then, both with
    map-side combining, so a parcel with very many sales takes no task of its own.
    """
    latest = lambda columns: F.max(F.when(F.col(columns[0]).isNotNull(), F.struct(*_SALE_ORDER, *columns)))
    per_address = (
        kept_sales(sales)
        .filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID", "PropertyAddress")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.struct(*_SALE_ORDER, "SalePrice")).alias("sale"),
            *[latest(columns).alias(columns[0]) for columns in _TOGETHER],
        )
    )
    frequent = F.when(is_not_blank("PropertyAddress"), F.struct((-F.col("n")).alias("rarity"), "PropertyAddress"))
    parcels = per_address.groupBy("ParcelID").agg(
        F.min(frequent).alias("address"),
        F.sum("n").alias("sale_count"),
        F.max("sale").alias("sale"),
        *[F.max(columns[0]).alias(columns[0]) for columns in _TOGETHER],
    )
    register = parcels.select(
        "ParcelID",
        "address.PropertyAddress",
        "sale_count",
        F.to_date("sale.SaleDate").alias("last_sale_date"),
        "sale.SalePrice",
        *[F.col(f"{columns[0]}.{c}").alias(c) for columns in _TOGETHER for c in columns],
    )
    first = ["ParcelID", "PropertyAddress", "PropertySplitAddress", "PropertySplitCity"]
    return split_property(register).select(*first, *[c for c in register.columns if c not in first])


def parcel_register_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the register and return it read back."""
    path = input_work_path(spark, ["housing", "parcel_register"], table_path(tables_dir, SALES))
    return write_and_read(parcel_register(read_table(spark, tables_dir, SALES)), path)


# ---------------------------------------------------------------- assessments against prices

ASSESSMENT_RATIOS_SQL = f"""{_KEPT_SQL}, used AS (
    SELECT TaxDistrict, year(SaleDate)::INT AS sale_year, TotalValue, SalePrice, TotalValue / SalePrice AS ratio FROM kept
    WHERE TaxDistrict IS NOT NULL AND isfinite(SalePrice) AND SalePrice > 0 AND isfinite(TotalValue) AND TotalValue > 0
      AND NOT EXISTS (SELECT 1 FROM (SELECT LegalReference FROM housing_sales GROUP BY LegalReference
                                     HAVING count(DISTINCT ParcelID) > 1) m WHERE m.LegalReference = kept.LegalReference)
), medians AS (
    SELECT *, quantile_cont(ratio, 0.5) OVER (PARTITION BY TaxDistrict, sale_year) AS median_ratio FROM used
)
SELECT TaxDistrict, sale_year, count(*) AS sale_count, any_value(median_ratio) AS median_ratio,
       100 * avg(abs(ratio - median_ratio)) / any_value(median_ratio) AS dispersion,
       avg(ratio) / (sum(TotalValue) / sum(SalePrice)) AS price_bias
FROM medians GROUP BY TaxDistrict, sale_year
"""


def assessed_sales(sales: DataFrame) -> DataFrame:
    """(TaxDistrict, sale_year, SalePrice, TotalValue, ratio) of the sales whose
    price can be held against the assessed value. Deeds that cover several parcels
    have one price for all of them and are left out."""
    parcels = sales.groupBy("LegalReference").agg(F.min("ParcelID").alias("first"), F.max("ParcelID").alias("last"))
    several = parcels.filter(F.col("first") != F.col("last")).select("LegalReference")
    positive = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    used = kept_sales(sales).filter(F.col("TaxDistrict").isNotNull() & positive("SalePrice") & positive("TotalValue"))
    return used.join(several, "LegalReference", "left_anti").select(
        "TaxDistrict",
        F.year("SaleDate").alias("sale_year"),
        "SalePrice",
        "TotalValue",
        (F.col("TotalValue") / F.col("SalePrice")).alias("ratio"),
    )


def assessment_ratios(assessed: DataFrame) -> DataFrame:
    """How close assessed values come to prices per tax district and year:
    (TaxDistrict, sale_year, sale_count, median_ratio, dispersion, price_bias).

    ``dispersion`` is the mean distance from the median ratio in per cent of it. A
    ``price_bias`` above 1 means that dear property is assessed lower. ``assessed``
    (:func:`assessed_sales`) is read several times, so pass a written table.
    """
    group = ["TaxDistrict", "sale_year"]
    medians = median_per_key(assessed, group, "ratio").withColumnRenamed("median", "median_ratio")
    apart: Column = F.avg(F.abs(F.col("ratio") - F.col("median_ratio")) / F.col("median_ratio"))
    return (
        assessed.join(medians, group)
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.first("median_ratio").alias("median_ratio"),
            (100 * apart).alias("dispersion"),
            (F.avg("ratio") / (F.sum("TotalValue") / F.sum("SalePrice"))).alias("price_bias"),
        )
    )


def assessment_ratios_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = input_work_path(spark, ["housing", "assessed_sales"], table_path(tables_dir, SALES))
    return assessment_ratios(write_and_read(assessed_sales(read_table(spark, tables_dir, SALES)), path))
