"""Valuations against SQL, on a planted relation, and the laws they keep."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import housing as H
from tablewright.plans import valuation as V


def _errors(found, prices, least=1000):
    """Mean distances of estimates and plain valuations from the prices."""
    rows = [r for r in found if r[1] >= least and prices.get(r[0]) and 0 < prices[r[0]] < math.inf]
    mean = lambda column: sum(abs(math.log(r[column] / prices[r[0]])) for r in rows) / len(rows)
    return mean(3), mean(2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plain_valuation_matches_sql_and_estimates_come_near_it(spark, folder):
    d = tables_dir(folder)
    found = spark_rows(V.valuation_report(spark, d))
    assert_same_rows([r[:3] for r in found], duck_rows(duckdb_connection(d), V.VALUATION_BASELINE_SQL))
    assert all(0 < r[3] < math.inf for r in found)
    estimate, plain = _errors(found, dict(spark_rows(H.clean_report(spark, d).select("UniqueID", "SalePrice"))))
    assert estimate <= 1.05 * plain


def _market(spark, rows):
    """Made-up sales; columns not given are unknown."""
    rest = {"LandValue": "double", "Acreage": "double", "YearBuilt": "int", "FullBath": "int", "HalfBath": "int"}
    sales = spark.createDataFrame(
        rows,
        "UniqueID long, SaleDate date, SalePrice double, TotalValue double, "
        "PropertySplitCity string, LandUse string, Bedrooms int",
    )
    return V.sale_factors(sales.select("*", *[F.lit(None).cast(t).alias(c) for c, t in rest.items()]))


def test_learns_from_earlier_years_only(spark):
    rng = random.Random(3)
    rows = []
    for n in range(3000):
        year, city, rooms = 2012 + n % 5, rng.choice(["Hill", "Lake", "Mill"]), rng.randint(1, 5)
        worth = 1e5 * {"Hill": 1.0, "Lake": 2.0, "Mill": 0.6}[city] * 1.2**rooms
        price = 1.0 if n % 50 == 0 else worth * math.exp(rng.gauss(0, 0.1))
        rows.append((n, dt.date(year, 1 + n % 12, 1), price, 1e5 if n % 2 else None, city, "HOUSE", rooms))
    found = spark_rows(V.valuation(_market(spark, rows)))
    assert {r[0] for r in found} == {r[0] for r in rows if r[1].year > 2012}
    honest = {r[0]: r[2] for r in rows if r[2] > 1}
    estimate, plain = _errors(found, honest)
    assert estimate < 0.5 * plain
    # Prices of 2014 and later say nothing about sales of 2014.
    changed = [(*r[:2], r[2] * 9 if r[1].year >= 2014 else r[2], *r[3:]) for r in rows]
    until = {r[0] for r in rows if r[1].year <= 2014}
    again = spark_rows(V.valuation(_market(spark, changed)))
    assert_same_rows([r for r in again if r[0] in until], [r for r in found if r[0] in until])


def test_odd_sales(spark):
    nan, inf, day = math.nan, math.inf, dt.date.fromisoformat
    rows = [
        (1, day("2001-05-01"), 100.0, 50.0, "A", "X", 1),
        (2, day("2001-05-01"), nan, 50.0, None, "", None),
        (3, day("2003-05-01"), inf, 10.0, "A", "X", 1),
        (4, day("2003-05-01"), None, None, None, None, None),
        (5, day("2004-05-01"), -5.0, 0.0, "B", "Y", 99),
        (6, None, 100.0, 50.0, "A", "X", 1),
    ]
    found = {r[0]: r[1:] for r in spark_rows(V.valuation(_market(spark, rows)))}
    assert found == {3: (1, 20.0, 20.0), 4: (1, 100.0, 100.0), 5: (1, 100.0, 100.0)}
    assert V.valuation(_market(spark, rows[:2])).count() == 0
    assert V.valuation(_market(spark, rows).limit(0)).count() == 0
