"""Physical plans and laws: no Python in the plans, no window over all rows
in one partition, one scan of the postings per vocabulary breakdown; fill
and dedupe are idempotent, histograms add up, and repartitioning the input
changes no result."""

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, spark_rows, tables_dir

from tablewright.plans import epidemic as E
from tablewright.plans import housing as H
from tablewright.plans import jobs as J
from tablewright.sources.tables import read_postings, read_table

PLANNED = [
    E.vaccination_coverage_report,
    E.total_consistency_report,
    E.case_forecast_report,
    H.clean_report,
    H.flag_duplicates_report,
    J.by_specialization_report,
    J.by_skill_report,
    J.skill_pairs_report,
    J.salary_histogram_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_plans_stay_in_the_jvm_and_partitioned(spark, query):
    plan = _plan(query(spark, tables_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [J.by_specialization_report, J.by_qualification_report, J.by_skill_report]
)
def test_breakdown_scans_postings_once(spark, query):
    df = query(spark, tables_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("job_postings.parquet") == 1


def test_fill_and_dedupe_are_idempotent(spark):
    sales = read_table(spark, tables_dir("odd"), "housing_sales")
    filled = H.fill_address(sales)
    assert filled.count() == sales.count()
    assert_same_rows(spark_rows(H.fill_address(filled)), spark_rows(filled))
    deduped = H.dedupe(sales)
    assert_same_rows(spark_rows(H.dedupe(deduped)), spark_rows(deduped))


def test_histogram_counts_add_up(spark):
    postings = read_postings(spark, tables_dir("sf0.01"))
    terms = J._terms(spark, tables_dir("sf0.01"))
    roles = J.roles(postings, terms)
    for column, hist in (
        ("mean_salary", J.salary_histogram(roles)),
        ("experience_required", J.experience_histogram(roles)),
    ):
        total = hist.agg(F.sum("count")).first()[0]
        assert total == roles.filter(F.col(column).isNotNull()).count()


def test_filter_counts_add_up(spark):
    included, excluded, remaining = J.filter_counts_report(spark, tables_dir("sf0.01")).first()
    assert included == excluded + remaining


def test_repartitioning_changes_nothing(spark):
    d = tables_dir("odd")
    sales = read_table(spark, d, "housing_sales")
    spread = sales.repartition(7, "UniqueID")
    assert_same_rows(spark_rows(H.clean(spread)), spark_rows(H.clean(sales)))
    deaths, vacc = read_table(spark, d, "covid_deaths"), read_table(spark, d, "covid_vaccinations")
    assert_same_rows(
        spark_rows(E.vaccination_coverage(deaths.repartition(5), vacc.repartition(3))),
        spark_rows(E.vaccination_coverage(deaths, vacc)),
    )
