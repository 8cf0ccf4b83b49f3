"""Job-posting analyses against their SQL statements."""

import pytest
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import jobs as J

CASES = [
    (J.titles_report, J.TITLES_SQL),
    (J.latest_postings_report, J.LATEST_POSTINGS_SQL),
    (J.filter_counts_report, J.FILTER_COUNTS_SQL),
    (J.title_term_hits_report, J.TITLE_TERM_HITS_SQL),
    (J.relevant_roles_report, J.RELEVANT_ROLES_SQL),
    (J.summary_report, J.SUMMARY_SQL),
    (J.salary_histogram_report, J.SALARY_HISTOGRAM_SQL),
    (J.experience_histogram_report, J.EXPERIENCE_HISTOGRAM_SQL),
    (J.salary_by_experience_report, J.SALARY_BY_EXPERIENCE_SQL),
    (J.experience_salary_correlation_report, J.EXPERIENCE_SALARY_CORRELATION_SQL),
    (J.final_population_report, J.FINAL_POPULATION_SQL),
    (J.by_specialization_report, J.BY_SPECIALIZATION_SQL),
    (J.by_qualification_report, J.BY_QUALIFICATION_SQL),
    (J.by_skill_report, J.BY_SKILL_SQL),
    (J.skill_pairs_report, J.SKILL_PAIRS_SQL),
    (J.by_city_report, J.BY_CITY_SQL),
    (J.by_province_report, J.BY_PROVINCE_SQL),
    (J.by_region_report, J.BY_REGION_SQL),
    (J.salary_by_company_report, J.SALARY_BY_COMPANY_SQL),
    (J.low_pay_report, J.LOW_PAY_SQL),
    (J.pay_shares_report, J.PAY_SHARES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = tables_dir(folder)
    actual = spark_rows(query(spark, d))
    expected = duck_rows(duckdb_connection(d), sql)
    assert_same_rows(actual, expected)
