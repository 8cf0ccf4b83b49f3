"""Hand-written rows for cases the generated tables seldom or never hold. All
of them are made up for the tests."""

import datetime as dt
import os
import re
import shutil

from pyspark.sql import functions as F
from support import assert_same_rows, spark_rows, tables_dir

from tablewright.functions import text_to_double
from tablewright.operators.versions import number_within_key
from tablewright.operators.vocabulary import load_vocabulary, term_pair_counts, term_stats
from tablewright.plans import epidemic as E
from tablewright.plans import housing as H
from tablewright.plans import jobs as J


def _vocabulary(spark, terms):
    rows = [("skill", term, "literal", position) for term, position in terms]
    return load_vocabulary(spark.createDataFrame(rows, "facet string, term string, match_mode string, position int"))


def test_terms_at_one_position_are_told_apart(spark):
    vocabulary = _vocabulary(spark, [("sql", 1), ("excel", 1)])
    rows = spark.createDataFrame([("SQL, Excel", 10.0), ("sql", 20.0), (None, 5.0)], "text string, pay double")
    stats = term_stats(rows, "text", "pay", vocabulary.facet_table("skill"), vocabulary.terms("skill"), "term")
    assert_same_rows(spark_rows(stats), [("sql", 2, 15.0), ("excel", 1, 10.0)])
    pairs = term_pair_counts(rows, "text", vocabulary.facet_table("skill"), vocabulary.terms("skill"))
    assert spark_rows(pairs) == [("excel", "sql", 1)]


def test_large_vocabulary(spark):
    vocabulary = _vocabulary(spark, [(f"<{n}>", n) for n in range(2001)])
    rows = spark.createDataFrame([("<0> <2000>", 1.0), ("<2000>", 3.0)], "text string, pay double")
    stats = term_stats(rows, "text", "pay", vocabulary.facet_table("skill"), vocabulary.terms("skill"), "term")
    found = {term: (count, mean) for term, count, mean in spark_rows(stats)}
    assert len(found) == 2001
    assert {t: c for t, c in found.items() if c[0]} == {"<0>": (1, 1.0), "<2000>": (2, 2.0)}


def test_number_text_ends_at_its_last_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 1.5E+1 ",), ("",)], "t string")
    assert [r[0] for r in rows.select(text_to_double("t")).collect()] == [12.0, None, 15.0, 0.0]


def test_location_search_folds_case(spark):
    rows = spark.createDataFrame(
        [("Große Straße", dt.date(2021, 1, 1), 1.0, 10.0), ("Ort", dt.date(2021, 1, 1), 1.0, 10.0)],
        "location string, date date, total_cases double, population double",
    )
    assert [r[0] for r in spark_rows(E.location_search(rows, "STRASSE"))] == ["Große Straße"]


def test_total_consistency_sums_rows_without_continent(spark):
    base = spark.read.parquet(f"{tables_dir('odd')}/covid_deaths.parquet").limit(0)
    rows = [
        {"iso_code": "AA", "location": "A", "continent": c, "date": dt.date(2021, 1, d), "new_cases": 5.0,
         "total_cases": total, "loaded_at": dt.datetime(2021, 2, 1)}
        for d, c, total in ((1, None, 5.0), (2, "Asia", 10.0), (3, "Asia", 10.0))
    ]
    filled = spark.createDataFrame([tuple(r.get(c) for c in base.columns) for r in rows], base.schema)
    found = E.total_consistency(filled).select("date", "expected_total_cases", "difference")
    assert spark_rows(found) == [(dt.date(2021, 1, 3), 15.0, -5.0)]


def test_coverage_joins_the_rows_once(spark):
    d = tables_dir("sf0.001")
    plan = E.vaccination_coverage_report(spark, d)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = [len(re.match(r"[\s:+|-]*", line)[0]) for line in plan]
    row_joins = 0
    for k, line in enumerate(plan):
        if "Join Inner" in line:
            end = next((n for n in range(k + 1, len(plan)) if depth[n] <= depth[k]), len(plan))
            row_joins += not any("Aggregate" in below for below in plan[k:end])
    assert row_joins == 1


def test_far_off_id_leaves_the_numbering_spread(spark):
    rows = spark.range(1000).selectExpr("id", "'k' AS k").union(spark.sql("SELECT 1L << 60 AS id, 'k' AS k"))
    numbered = number_within_key(rows, ["k"], "id", buckets=8)
    assert [r[0] for r in numbered.orderBy("id").select("row_number").collect()] == list(range(1, 1002))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.search(r"filter\(\[([\d,]+)\]", plan)[1].split(",")) == 7


def test_late_sales_reach_the_cleaned_table(spark, tmp_path):
    sales = spark.read.parquet(f"{tables_dir('odd')}/housing_sales.parquet")
    work = str(tmp_path / "incremental")
    H.apply_new_sales(sales.filter("UniqueID % 2 = 0"), work)
    for _ in range(2):  # The second call finds nothing new.
        assert_same_rows(spark_rows(H.apply_new_sales(sales, work)), spark_rows(H.clean(sales)))
    assert os.listdir(work) == ["table=0"]


def test_corrected_and_removed_sales_leave_the_cleaned_table(spark, tmp_path):
    sales = spark.read.parquet(f"{tables_dir('odd')}/housing_sales.parquet").filter("year(SaleDate) < 2015")
    corrected = sales.withColumn("SalePrice", F.expr("if(UniqueID % 9 = 0, SalePrice + 1, SalePrice)"))
    work = str(tmp_path / "incremental")
    os.makedirs(f"{work}/notes")  # Other folders there are left alone.
    for received in (sales, corrected, corrected.filter("UniqueID % 7 > 0"), sales):
        assert_same_rows(spark_rows(H.apply_new_sales(received, work)), spark_rows(H.clean(received)))


def test_a_new_run_keeps_no_tables_of_an_older_one(spark, tmp_path):
    deaths, vaccinations = (
        spark.read.parquet(f"{tables_dir('odd')}/{t}.parquet") for t in ("covid_deaths", "covid_vaccinations")
    )
    old = dict(spark_rows(E.exploration_run(deaths, vaccinations, str(tmp_path), run_id="old")))
    new = dict(spark_rows(E.exploration_run(deaths.limit(0), vaccinations, str(tmp_path), run_id="new")))
    assert old["epi_death_rate"] > 0 and new["epi_death_rate"] == 0


def test_jobs_over_two_folders_keep_their_tables_apart(spark):
    reports = (E.daily_upsert_report, E.vaccination_upsert_report, H.cleaned_table_report, H.quarantine_report, J.load_postings_report)
    for report in reports:
        first = report(spark, tables_dir("odd"))
        before = spark_rows(first)
        report(spark, tables_dir("sf0.001"))
        assert_same_rows(spark_rows(first), before)
        assert_same_rows(spark_rows(report(spark, tables_dir("odd"))), before)


def test_replaced_stream_input_starts_anew(spark, tmp_path):
    for folder in ("sf0.001", "odd"):
        shutil.copyfile(f"{tables_dir(folder)}/housing_sales.parquet", tmp_path / "housing_sales.parquet")
        sales = spark.read.parquet(f"{tables_dir(folder)}/housing_sales.parquet")
        spark.catalog.clearCache()
        assert H.stream_dedupe_report(spark, str(tmp_path)).count() == H.dedupe(sales).count()
        os.utime(tmp_path / "housing_sales.parquet", (1, 1))
