"""Clean epidemic days, waves, listing versions and monthly pay against SQL, and
the cases where such series go wrong."""

import datetime as dt

import pytest
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir
from tablewright.plans import listing_history as L
from tablewright.sources.tables import read_postings


def _days(spark, series):
    """Rows of the deaths table from (location, day of 2021, cases)."""
    start, at = dt.date(2021, 1, 1), dt.datetime(2023, 1, 1)
    rows = [("X", "Europe", place, start + dt.timedelta(day), 100_000.0, cases, at) for place, day, cases in series]
    return spark.createDataFrame(
        rows, "iso_code string, continent string, location string, date date, population double, new_cases double, loaded_at timestamp"
    )


def test_a_scrape_closes_what_changed_and_applies_once(spark, tmp_path):
    postings = read_postings(spark, tables_dir("odd"))
    july = postings.scraped_at >= "2023-07-01"
    first = L.apply_scrape(postings.filter(~july), str(tmp_path), 1)
    second = L.apply_scrape(postings.filter(july), str(tmp_path), 2)
    whole = spark_rows(L.with_scrape(None, postings))
    assert_same_rows(spark_rows(second), whole)
    assert_same_rows(spark_rows(L.with_scrape(second, postings.filter(july))), whole)
    assert second.filter("valid_to is null").count() == postings.select("job_id").distinct().count()
    assert second.groupBy().sum("scrape_count").first()[0] == postings.count()
    assert first.filter("valid_to is null").count() > 0 and second.filter("valid_to is not null").count() > 0


def test_content_that_returns_is_a_new_version(spark):
    postings = read_postings(spark, tables_dir("sf0.001")).limit(1).drop("row_id", "scraped_at", "max_salary")
    seen = [(k, dt.datetime(2023, 6, 1 + k), pay) for k, pay in enumerate([5.0, 5.0, None, float("nan"), 5.0])]
    rows = postings.crossJoin(spark.createDataFrame(seen, "row_id long, scraped_at timestamp_ntz, max_salary double"))
    found = L.with_scrape(None, rows).orderBy("version").collect()
    assert [(r["version"], r["max_salary"], r["scrape_count"], r["valid_from"].day) for r in found] == [(1, 5.0, 2, 1), (2, None, 2, 3), (3, 5.0, 1, 5)]
    assert [r["valid_to"] and r["valid_to"].day for r in found] == [3, 5, None]
