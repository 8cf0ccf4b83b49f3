"""Daily series, repaired salaries, the parcel register and what is read from
them, against SQL and by the laws they keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.operators.quantiles import median_per_key
from tablewright.plans import parcels as P
from tablewright.plans import salary_repair as S
from tablewright.sources.tables import read_postings, read_table


def test_repairing_again_changes_no_salary(spark):
    # Made-up figures: swapped, yearly, both, too high, lone, negative and infinite.
    pay = [(20.0, 10.0), (240e3, 360e3), (360e3, 240e3), (9e6, 9e6), (None, 200e3), (-5.0, 10.0), (10.0, float("inf")), (None, None)]
    once = S.repair_salaries(spark.createDataFrame(pay, "min_salary double, max_salary double"))
    assert [tuple(r) for r in once.select("min_salary", "max_salary", "swapped", "yearly", "unusable").collect()] == [
        (10.0, 20.0, True, False, False),
        (20e3, 30e3, False, True, False),
        (20e3, 30e3, True, True, False),
        (None, None, False, True, True),
        (None, 200e3, False, False, False),
        (None, None, False, False, True),
        (None, None, False, False, True),
        (None, None, False, False, False),
    ]
    salaries = ["min_salary", "max_salary", "mean_salary"]
    assert spark_rows(S.repair_salaries(once).select(*salaries)) == spark_rows(once.select(*salaries))


def test_quarantine_keeps_figures_as_received(spark, tmp_path):
    postings = read_postings(spark, tables_dir("odd"))
    repaired = S.write_repaired(postings, str(tmp_path))
    aside = spark.read.parquet(f"{tmp_path}/quarantine")
    assert aside.columns == postings.columns
    assert aside.count() == repaired.filter("unusable").count()
    assert aside.filter("min_salary is null and max_salary is null").count() == 0


def test_doubled_assessments_double_only_the_median_ratio(spark):
    sales = read_table(spark, tables_dir("sf0.001"), "housing_sales")
    halved = lambda df, by: sorted((r[0], r[1], r[2], round(r[3] / by, 9), round(r[4], 7), round(r[5], 9)) for r in df.collect())
    once = P.assessment_ratios(P.assessed_sales(sales))
    twice = P.assessment_ratios(P.assessed_sales(sales.withColumn("TotalValue", 2 * F.col("TotalValue"))))
    assert halved(once, 1) == halved(twice, 2)


def test_median_of_one_large_key(spark):
    rows = spark.range(3001).select(F.when(F.col("id") < 2900, "hot").otherwise("cold").alias("k"), (F.col("id") % 1450).cast("double").alias("v"))
    expected = {r["k"]: r["m"] for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert dict(spark_rows(median_per_key(rows, ["k"], "v"))) == expected
