"""Streaming jobs: deliveries split into several files arrive in two runs
that share a checkpoint (a stop and a restart), several files per run, and
the final tables must equal the batch results over all rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import epidemic as E
from tablewright.plans import housing as H
from tablewright.plans import jobs as J
from tablewright.streaming import epidemic as ES
from tablewright.streaming.batchlog import file_stream


def _split_in_two_runs(table: pa.Table, tmp_path, parts: int = 4):
    """A source folder holding the first half of ``parts`` delivery files cut
    from ``table`` in row order, and a function that writes the rest."""
    source = tmp_path / "source"
    source.mkdir()
    step = -(-table.num_rows // parts)

    def deliver(indexes):
        for i in indexes:
            pq.write_table(table.slice(i * step, step), str(source / f"part-{i:03d}.parquet"))

    deliver(range(parts // 2))
    return str(source), lambda: deliver(range(parts // 2, parts))


def _odd_table(name: str) -> pa.Table:
    return pq.read_table(os.path.join(tables_dir("odd"), f"{name}.parquet"))


def test_stream_running_vaccinations_restart(spark, tmp_path):
    vacc = _odd_table("covid_vaccinations").sort_by("loaded_at")
    source, deliver_rest = _split_in_two_runs(vacc, tmp_path)
    deaths = spark.read.parquet(os.path.join(tables_dir("odd"), "covid_deaths.parquet"))
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    ES.stream_running_vaccinations(deaths, file_stream(spark, source, 1), work, ck)
    deliver_rest()
    ES.stream_running_vaccinations(deaths, file_stream(spark, source, 1), work, ck)
    actual = spark_rows(ES.read_running_vaccinations(spark, work))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.RUNNING_VACCINATIONS_SQL)
    assert_same_rows(actual, expected)


def test_stream_running_vaccinations_late_rows_first(spark, tmp_path):
    """Newest deliveries first: early dates arrive last and must still
    update every later total."""
    vacc = _odd_table("covid_vaccinations").sort_by([("date", "descending")])
    source, deliver_rest = _split_in_two_runs(vacc, tmp_path)
    deliver_rest()
    deaths = spark.read.parquet(os.path.join(tables_dir("odd"), "covid_deaths.parquet"))
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    ES.stream_running_vaccinations(deaths, file_stream(spark, source, 1), work, ck)
    actual = spark_rows(ES.read_running_vaccinations(spark, work))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.RUNNING_VACCINATIONS_SQL)
    assert_same_rows(actual, expected)


def test_stream_global_daily_totals_restart(spark, tmp_path):
    deaths = _odd_table("covid_deaths").sort_by("loaded_at")
    source, deliver_rest = _split_in_two_runs(deaths, tmp_path)
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    ES.stream_global_daily_totals(file_stream(spark, source, 1), work, ck)
    deliver_rest()
    ES.stream_global_daily_totals(file_stream(spark, source, 1), work, ck)
    actual = spark_rows(ES.read_global_daily_totals(spark, work))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.GLOBAL_DAILY_TOTALS_SQL)
    assert_same_rows(actual, expected)


def test_stream_global_daily_totals_correction_leaves_countries(spark, tmp_path):
    """A later version that blanks a day's only country row removes the
    date from the totals."""
    schema = _odd_table("covid_deaths").schema

    # A made-up country with one day delivered twice.
    def row(continent, loaded, cases):
        return {
            "iso_code": "XA", "continent": continent, "location": "Xland",
            "date": dt.date(2021, 1, 1), "population": 10.0, "total_cases": cases,
            "new_cases": cases, "total_deaths": 0.0, "new_deaths": 0.0,
            "reproduction_rate": None, "icu_patients": None,
            "loaded_at": dt.datetime(2021, 1, loaded, tzinfo=dt.timezone.utc),
        }

    first = pa.Table.from_pylist([row("Europe", 2, 5.0)], schema=schema)
    later = pa.Table.from_pylist([row(" ", 9, 7.0)], schema=schema)
    source = tmp_path / "source"
    source.mkdir()
    pq.write_table(first, str(source / "part-000.parquet"))
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    ES.stream_global_daily_totals(file_stream(spark, str(source), 1), work, ck)
    assert spark_rows(ES.read_global_daily_totals(spark, work))[0][1] == 5.0
    pq.write_table(later, str(source / "part-001.parquet"))
    ES.stream_global_daily_totals(file_stream(spark, str(source), 1), work, ck)
    assert spark_rows(ES.read_global_daily_totals(spark, work)) == []


def test_stream_dedupe_any_order_restart(spark, tmp_path):
    """Sales arrive with the largest ids first, so later rows replace
    earlier survivors."""
    sales = _odd_table("housing_sales").sort_by([("UniqueID", "descending")])
    source, deliver_rest = _split_in_two_runs(sales, tmp_path)
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    H.stream_dedupe(file_stream(spark, source, 1), work, ck)
    deliver_rest()
    actual = spark_rows(H.stream_dedupe(file_stream(spark, source, 1), work, ck))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), H.DEDUPE_SQL)
    assert_same_rows(actual, expected)


def test_stream_listings_restart(spark, tmp_path):
    postings = _odd_table("job_postings").sort_by("scraped_at")
    source, deliver_rest = _split_in_two_runs(postings, tmp_path)
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    J.stream_listings(file_stream(spark, source, 1), work, ck)
    deliver_rest()
    actual = spark_rows(J.stream_listings(file_stream(spark, source, 1), work, ck))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), J.LATEST_POSTINGS_SQL)
    assert_same_rows(actual, expected)


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    postings = _odd_table("job_postings")
    source, deliver_rest = _split_in_two_runs(postings, tmp_path)
    deliver_rest()
    work, ck = str(tmp_path / "work"), str(tmp_path / "ck")
    first = spark_rows(J.stream_listings(file_stream(spark, source, 2), work, ck))
    again = spark_rows(J.stream_listings(file_stream(spark, source, 2), work, ck))
    assert_same_rows(again, first)
