"""Epidemic analyses against their SQL statements, on the small tables and on
the table copy with nulls, repeats and repeated keys."""

import pytest
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import epidemic as E

CASES = [
    (E.rollup_rows_report, E.ROLLUP_ROWS_SQL),
    (E.death_rate_report, E.DEATH_RATE_SQL),
    (E.infection_rate_report, E.INFECTION_RATE_SQL),
    (E.location_search_report, E.LOCATION_SEARCH_SQL),
    (E.peak_infection_report, E.PEAK_INFECTION_SQL),
    (E.deaths_by_country_report, E.DEATHS_BY_COUNTRY_SQL),
    (E.max_deaths_by_continent_report, E.MAX_DEATHS_BY_CONTINENT_SQL),
    (E.deaths_by_rollup_report, E.DEATHS_BY_ROLLUP_SQL),
    (E.continent_death_totals_report, E.CONTINENT_DEATH_TOTALS_SQL),
    (E.peak_day_report, E.PEAK_DAY_SQL),
    (E.global_totals_guarded_report, E.GLOBAL_TOTALS_GUARDED_SQL),
    (E.global_totals_report, E.GLOBAL_TOTALS_SQL),
    (E.rollup_reconciliation_report, E.ROLLUP_RECONCILIATION_SQL),
    (E.duplicate_days_report, E.DUPLICATE_DAYS_SQL),
    (E.total_consistency_report, E.TOTAL_CONSISTENCY_SQL),
    (E.running_vaccinations_report, E.RUNNING_VACCINATIONS_SQL),
    (E.vaccination_coverage_report, E.VACCINATION_COVERAGE_SQL),
    (E.total_vaccinations_report, E.TOTAL_VACCINATIONS_SQL),
    (E.vaccination_coverage_latest_report, E.VACCINATION_COVERAGE_LATEST_SQL),
    (E.unmatched_vaccinations_report, E.UNMATCHED_VACCINATIONS_SQL),
    (E.global_daily_totals_report, E.GLOBAL_DAILY_TOTALS_SQL),
    (E.weekly_growth_report, E.WEEKLY_GROWTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = tables_dir(folder)
    actual = spark_rows(query(spark, d))
    expected = duck_rows(duckdb_connection(d), sql)
    assert_same_rows(actual, expected)
