"""What properties should sell for, learned from the sales of earlier years.

A plain valuation takes the median of earlier prices, or of prices per assessed
value where a property is assessed. A ridge regression then learns how city, land
use, building and level of assessment move a price away from that. Each year is
valued with what the years before it teach, and the regression is used only once it
has valued earlier years better than the plain valuation did.

Sums over sales are kept per year, so the regressions of all years need one pass.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import is_not_blank
from tablewright.operators.least_squares import ridge
from tablewright.operators.quantiles import Range, order_statistics
from tablewright.plans.housing import CLEAN_SQL, SALES, clean
from tablewright.session import input_work_path
from tablewright.sources.sinks import write_and_read
from tablewright.sources.tables import read_table, table_path

VALUATION_BASELINE_SQL = f"""
WITH cleaned AS ({CLEAN_SQL}), sales AS (
    SELECT UniqueID, year(SaleDate) AS y, CASE WHEN isfinite(SalePrice) AND SalePrice > 0 THEN SalePrice END AS price,
           CASE WHEN isfinite(TotalValue) AND TotalValue > 0 THEN TotalValue END AS assessed
    FROM cleaned
), earlier AS (
    SELECT years.y, count(*) AS training_count, quantile_cont(price, 0.5) AS price,
           quantile_cont(price / assessed, 0.5) AS ratio
    FROM (SELECT DISTINCT y FROM sales) years JOIN sales ON sales.y < years.y AND price IS NOT NULL GROUP BY years.y
)
SELECT UniqueID, training_count, coalesce(assessed * ratio, earlier.price) AS baseline_price
FROM sales JOIN earlier USING (y)
"""

#: Cities, and land uses, are told apart by this many hash values.
CATEGORIES = 64
#: Penalty on squared effects: what few sales have in common counts little.
PENALTY = 30.0
#: How much less a year's sales teach than those of the year after it.
FADING = 0.5
# Largest distance of a price from the plain valuation, as a logarithm, that
# teaches or is estimated. Deeds for a dollar say nothing of a property's worth.
_LARGEST = 2.0

_RESPONSE, _CONSTANT = -1, 0
# Columns with a usual value and spread; a missing value counts as the usual one.
_MEASURES = {
    "Acreage": (0.3, 1.0),
    "YearBuilt": (1975.0, 25.0),
    "Bedrooms": (3.0, 1.0),
    "FullBath": (2.0, 1.0),
    "HalfBath": (0.5, 0.5),
}
_LABELS = ("PropertySplitCity", "LandUse")
# Bands of the assessed value and of the land's share in it come last. They say how
# assessments of cheap, dear and sparsely built property stray from prices.
_BANDS = 1 + len(_MEASURES) + CATEGORIES * len(_LABELS)
_VALUE_BANDS, _SHARE_BANDS = 64, 20
_FACTORS = _BANDS + _VALUE_BANDS + _SHARE_BANDS + 1


def _positive(value: str) -> Column:
    return F.when((F.col(value) > 0) & (F.col(value) < float("inf")), F.col(value))


def _factor(number: int | Column, value: Column) -> Column:
    number = number if isinstance(number, Column) else F.lit(number)
    return F.struct(number.cast("int").alias("id"), value.cast("double").alias("value"))


def sale_factors(cleaned: DataFrame) -> DataFrame:
    """(UniqueID, year, price, assessed, factors) of cleaned sales.

    Prices and assessed values that aren't finite or above 0 are null. ``factors``
    lists what is known of the property as (id, value), with a constant.
    """
    factors = [_factor(_CONSTANT, F.lit(1.0))]
    for number, (column, (usual, spread)) in enumerate(_MEASURES.items(), 1):
        distance = (F.col(column).cast("double") - usual) / spread
        # NaN counts as the largest value, so it is ruled out by itself.
        known = F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double"))
        factors.append(F.when(known, _factor(number, F.greatest(F.lit(-3.0), F.least(F.lit(3.0), distance)))))
    for place, column in enumerate(_LABELS):
        hashed = F.pmod(F.xxhash64(F.lower(F.trim(column))), F.lit(CATEGORIES))
        first = 1 + len(_MEASURES) + place * CATEGORIES
        factors.append(F.when(is_not_blank(column), _factor(first + hashed, F.lit(1.0))))
    # Bands are a fifth wide in the logarithm; those that share a number are worlds apart.
    band = F.pmod(F.floor(5 * F.log(_positive("TotalValue"))), F.lit(_VALUE_BANDS))
    share = F.col("LandValue") / _positive("TotalValue")
    factors.append(F.when(band.isNotNull(), _factor(_BANDS + band, F.lit(1.0))))
    share_band = _BANDS + _VALUE_BANDS + F.floor(share * _SHARE_BANDS)
    factors.append(F.when(share.between(0, 1), _factor(share_band, F.lit(1.0))))
    return cleaned.filter(F.col("SaleDate").isNotNull()).select(
        "UniqueID",
        F.year("SaleDate").alias("year"),
        _positive("SalePrice").alias("price"),
        _positive("TotalValue").alias("assessed"),
        F.array_compact(F.array(*factors)).alias("factors"),
    )


def earlier_medians(sales: DataFrame) -> DataFrame:
    """(year, training_count, price, ratio) per year that has priced sales before it:
    their number, median price and median price per assessed value."""
    columns = {"price": F.col("price"), "ratio": F.col("price") / F.col("assessed")}
    each = [f(c).alias(f"{name} {f.__name__}") for name, c in columns.items() for f in (F.count, F.min, F.max)]
    # One row per calendar year.
    per_year = sales.groupBy("year").agg(*each).orderBy("year").collect()
    years = [row["year"] for row in per_year]
    wanted, counts = {}, {}
    for k, year in enumerate(years):
        for name in columns:
            before = [row for row in per_year[:k] if row[f"{name} count"]]
            counts[year, name] = count = sum(row[f"{name} count"] for row in before)
            if count:
                low, high = min(row[f"{name} min"] for row in before), max(row[f"{name} max"] for row in before)
                wanted[Range(f"{name} {year}", low, high, 0, count)] = sorted({(count - 1) // 2, count // 2})
    # Each value counts for every later year.
    later = F.explode(F.filter(F.array(*map(F.lit, years)), lambda year: year > F.col("year"))) if years else F.lit(0)
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), c.alias("value")) for name, c in columns.items()]))
    values = sales.filter("price IS NOT NULL").select("year", named.alias("v")).select(later.alias("year"), "v.*")
    values = values.filter("value IS NOT NULL").select(F.concat_ws(" ", "name", "year").alias("column_name"), "value")
    found = order_statistics(values, wanted) if wanted else {}

    def median(name: str, year: int) -> float | None:
        count = counts[year, name]
        if not count:
            return None
        low, high = (found[f"{name} {year}", rank] for rank in ((count - 1) // 2, count // 2))
        return low + (high - low) / 2

    rows = [
        (year, counts[year, "price"], median("price", year), median("ratio", year))
        for year in years
        if counts[year, "price"]
    ]
    return sales.sparkSession.createDataFrame(rows, "year int, training_count bigint, price double, ratio double")


def _year_sums(sales: DataFrame, medians: DataFrame) -> dict[tuple[bool, int], Counter]:
    """Sums of the products of all pairs of factors and of the distance from the
    plain valuation, by (whether against assessed values, year that they first teach).
    """
    taught = medians.select(F.col("year").alias("teaches"), F.col("price").alias("usual"), "ratio")
    # The first year after a sale's own that has sales.
    years = [row[0] for row in medians.select("year").orderBy("year").collect()]
    teaches = F.array_min(F.filter(F.array(*map(F.lit, years)), lambda year: year > F.col("year")))
    known = sales.filter("price IS NOT NULL").withColumn("teaches", teaches).join(F.broadcast(taught), "teaches")

    def against(assessed: bool, plain: Column) -> Column:
        distance = F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.log("price") - F.log(plain)))
        return F.when(plain.isNotNull(), F.struct(F.lit(assessed).alias("assessed"), distance.alias("distance")))

    kinds = F.array_compact(F.array(against(False, F.col("usual")), against(True, F.col("assessed") * F.col("ratio"))))
    used = F.filter("factors", lambda f: F.col("kind.assessed") | (f["id"] < _BANDS))
    rows = known.select("teaches", "factors", F.explode(kinds).alias("kind")).select(
        "teaches", "kind.assessed", F.concat(used, F.array(_factor(_RESPONSE, F.col("kind.distance")))).alias("terms")
    )
    products = F.flatten(
        F.transform(
            "terms",
            lambda a: F.transform(
                F.filter("terms", lambda b: b["id"] <= a["id"]),
                lambda b: F.struct(b["id"].alias("b"), a["id"].alias("a"), (a["value"] * b["value"]).alias("product")),
            ),
        )
    )
    pairs = rows.select("teaches", "assessed", F.explode(products).alias("p"))
    sums: dict[tuple[bool, int], Counter] = {}
    # Bounded by the number of years and of factors.
    for row in pairs.groupBy("assessed", "teaches", "p.a", "p.b").agg(F.sum("p.product").alias("total")).collect():
        sums.setdefault((row["assessed"], row["teaches"]), Counter())[row["a"], row["b"]] = row["total"]
    return sums


def yearly_effects(sales: DataFrame, medians: DataFrame) -> DataFrame:
    """(year, by_assessment, effects): what each factor adds to the logarithm of the
    plain valuation in a year, learned from the years before it. ``medians`` is not
    empty."""
    sums = _year_sums(sales, medians)
    rows = []
    for assessed in (False, True):
        learned: Counter = Counter()
        for year in sorted(year for kind, year in sums if kind == assessed):
            learned = Counter({pair: FADING * total for pair, total in learned.items()})
            # Counter.update adds, and keeps sums below 0.
            learned.update(sums[assessed, year])
            rows.append((year, assessed, _effects(learned)))
    return sales.sparkSession.createDataFrame(rows, "year int, by_assessment boolean, effects array<double>")


def _effects(products: Counter) -> list[float]:
    factors = sorted({a for a, _ in products} - {_CONSTANT, _RESPONSE})
    found = ridge(products, factors, _CONSTANT, _RESPONSE, PENALTY)
    rest = sum(products[factor, _CONSTANT] * effect for factor, effect in found.items())
    found[_CONSTANT] = (products[_CONSTANT, _RESPONSE] - rest) / products[_CONSTANT, _CONSTANT]
    return [found.get(number, 0.0) for number in range(_FACTORS)]


def _better_years(scored: DataFrame) -> Sequence[tuple[int, bool]]:
    """The (year, by_assessment) before which estimates came nearer to the prices
    than the plain valuation, over all years valued until then."""
    error = lambda c: F.sum(F.abs(F.log(c) - F.log("price")))
    gains = scored.filter("price IS NOT NULL").groupBy("year", "by_assessment").agg(
        (error("baseline_price") - error("estimate")).alias("gain")
    )
    gain = {(row["year"], row["by_assessment"]): row["gain"] for row in gains.collect()}
    years = [row["year"] for row in scored.select("year").distinct().collect()]
    return [
        (year, kind)
        for year in years
        for kind in (False, True)
        if math.fsum(g for (y, k), g in gain.items() if y < year and k == kind) > 0
    ]


def valuation(sales: DataFrame) -> DataFrame:
    """(UniqueID, training_count, baseline_price, estimated_price) for each sale
    that has priced sales in earlier calendar years.

    ``baseline_price`` is the plain valuation and ``estimated_price`` the price to
    expect. Neither depends on a price of the sale's own year or later. ``sales``
    (:func:`sale_factors`) is read several times, so pass a written table.
    """
    spark = sales.sparkSession
    medians = earlier_medians(sales)
    by_assessment = F.col("assessed").isNotNull() & F.col("ratio").isNotNull()
    known = medians.select("year", "training_count", F.col("price").alias("usual"), "ratio")
    valued = sales.join(F.broadcast(known), "year").select(
        "*",
        by_assessment.alias("by_assessment"),
        F.when(by_assessment, F.col("assessed") * F.col("ratio")).otherwise(F.col("usual")).alias("baseline_price"),
    )
    if medians.isEmpty():
        return valued.select("UniqueID", "training_count", "baseline_price", F.col("usual").alias("estimated_price"))
    effect = F.aggregate(
        "factors", F.lit(0.0), lambda total, f: total + f["value"] * F.coalesce(F.get("effects", f["id"]), F.lit(0.0))
    )
    effect = F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), effect))
    limited = lambda c: F.greatest(F.lit(sys.float_info.min), F.least(F.lit(sys.float_info.max), c))
    kind = ["year", "by_assessment"]
    scored = valued.join(F.broadcast(yearly_effects(sales, medians)), kind, "left").withColumn(
        "estimate", limited(F.col("baseline_price") * F.exp(effect))
    )
    better = spark.createDataFrame(_better_years(scored), "year int, by_assessment boolean").withColumn("better", F.lit(True))
    return scored.join(F.broadcast(better), kind, "left").select(
        "UniqueID",
        "training_count",
        "baseline_price",
        F.when(F.col("better"), F.col("estimate")).otherwise(limited(F.col("baseline_price"))).alias("estimated_price"),
    )


def valuation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = input_work_path(spark, ["housing", "sale_factors"], table_path(tables_dir, SALES))
    return valuation(write_and_read(sale_factors(clean(read_table(spark, tables_dir, SALES))), path))
