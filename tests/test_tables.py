"""Jobs that write tables: results match their SQL statements, reruns give
the same tables, inputs stay unchanged, and stopped runs resume."""

import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import epidemic as E
from tablewright.plans import housing as H
from tablewright.plans import jobs as J
from tablewright.sources.sinks import is_complete, write_table
from tablewright.sources.snapshots import SnapshotTable
from tablewright.sources.tables import table_path


def _read(spark, folder, name):
    return spark.read.parquet(table_path(tables_dir(folder), name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_table_matches_and_reruns(spark, tmp_path, folder):
    sales = _read(spark, folder, "housing_sales")
    before = spark_rows(sales)
    out = str(tmp_path / "cleaned")
    first = spark_rows(H.write_cleaned(sales, out))
    again = spark_rows(H.write_cleaned(sales, out))
    expected = duck_rows(duckdb_connection(tables_dir(folder)), H.CLEAN_SQL)
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)
    assert_same_rows(spark_rows(_read(spark, folder, "housing_sales")), before)
    assert is_complete(spark, out)


def test_quarantine_splits_sales(spark, tmp_path):
    sales = _read(spark, "odd", "housing_sales")
    quarantined, passing = H.quarantine_sales(sales, str(tmp_path / "quarantine"))
    con = duckdb_connection(tables_dir("odd"))
    assert_same_rows(spark_rows(quarantined), duck_rows(con, H.VALIDATE_SALES_SQL))
    failing_ids = {r[0] for r in spark_rows(quarantined)}
    passing_rows = spark_rows(passing)
    assert not failing_ids & {r[0] for r in passing_rows}
    assert len(passing_rows) + len(failing_ids) == sales.count()
    assert passing.columns == sales.columns


def test_load_postings_drops_index_and_trims_names(spark, tmp_path):
    raw = _read(spark, "odd", "job_postings")
    export = raw.withColumn("Unnamed: 0", F.col("row_id")).withColumnRenamed("job_title", " job_title ")
    loaded = J.load_postings(export, str(tmp_path / "postings"))
    assert loaded.columns == raw.columns
    expected = duck_rows(duckdb_connection(tables_dir("odd")), J.LOAD_POSTINGS_SQL)
    assert_same_rows(spark_rows(loaded), expected)


def test_staged_coverage_twice_is_not_doubled(spark, tmp_path):
    deaths, vacc = _read(spark, "odd", "covid_deaths"), _read(spark, "odd", "covid_vaccinations")
    path = str(tmp_path / "staging")
    E.staged_coverage(deaths, vacc, path, table="staging_test")
    rows = spark_rows(E.staged_coverage(deaths, vacc, path, table="staging_test"))
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.STAGED_COVERAGE_SQL)
    assert_same_rows(rows, expected)
    assert dict(spark.table("staging_test").dtypes)["date"] == "timestamp_ntz"


def test_view_sees_rows_added_later(spark, tmp_path):
    deaths_path, vacc_path = str(tmp_path / "deaths"), str(tmp_path / "vacc")
    _read(spark, "odd", "covid_deaths").write.parquet(deaths_path)
    vacc = _read(spark, "odd", "covid_vaccinations")
    vacc.write.parquet(vacc_path)
    first = E.vaccination_view(spark, deaths_path, vacc_path, view="trends_test").count()
    # Deliver the vaccination rows a second time: every joined pair doubles.
    vacc.write.mode("append").parquet(vacc_path)
    assert spark.table("trends_test").count() == 2 * first
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.VACCINATION_VIEW_SQL)
    assert len(expected) == first


def test_upsert_in_parts_equals_whole(spark, tmp_path):
    deaths = _read(spark, "odd", "covid_deaths")
    cut = deaths.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    path = str(tmp_path / "latest")
    E.daily_upsert(deaths.filter(F.col("loaded_at") > cut), path)
    E.daily_upsert(deaths.filter(F.col("loaded_at") <= cut), path)
    again = E.daily_upsert(deaths, path)
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.DAILY_UPSERT_SQL)
    assert_same_rows(spark_rows(again), expected)
    keys = again.groupBy(*E.DAY_KEY).count().filter("count > 1").count()
    assert keys == 0


def test_exploration_run_counts_and_resume(spark, tmp_path):
    deaths, vacc = _read(spark, "odd", "covid_deaths"), _read(spark, "odd", "covid_vaccinations")
    out = str(tmp_path / "reports")
    builders = E.exploration_reports(deaths, vacc)
    # A stopped run: only the first three reports were written.
    for name in list(builders)[:3]:
        write_table(builders[name](), os.path.join(out, "first", name))
    counts = dict(spark_rows(E.exploration_run(deaths, vacc, out, run_id="first")))
    assert set(counts) == set(builders)
    for name, build in builders.items():
        assert counts[name] == build().count(), name
    rerun = dict(spark_rows(E.exploration_run(deaths, vacc, out, run_id="second")))
    assert rerun == counts
    written = spark.read.parquet(os.path.join(out, "second", "epi_vaccination_coverage"))
    assert_same_rows(spark_rows(written), spark_rows(E.vaccination_coverage(deaths, vacc)))


def test_jobs_report_run_counts(spark, tmp_path):
    raw = _read(spark, "odd", "job_postings")
    terms = J.load_vocabulary(_read(spark, "odd", "posting_terms"))
    out = str(tmp_path / "jobs")
    counts = dict(spark_rows(J.report_run(raw, terms, out, run_id="run")))
    postings = J.load_postings(raw, str(tmp_path / "check"))
    role_rows = J.roles(postings, terms)
    builders = J.report_builders(postings, role_rows, terms)
    assert set(counts) == set(builders)
    for name, build in builders.items():
        assert counts[name] == build().count(), name
    assert dict(spark_rows(J.report_run(raw, terms, out, run_id="run"))) == counts


def test_vaccination_upsert_matches_and_reruns(spark, tmp_path):
    vacc = _read(spark, "odd", "covid_vaccinations")
    path = str(tmp_path / "vaccinations_latest")
    E.vaccination_upsert(vacc, path)
    again = E.vaccination_upsert(vacc, path)
    expected = duck_rows(duckdb_connection(tables_dir("odd")), E.VACCINATION_UPSERT_SQL)
    assert_same_rows(spark_rows(again), expected)


def test_snapshot_table_ignores_an_unfinished_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    first = spark.range(5).withColumnRenamed("id", "n")
    table.commit(first)
    # A write stopped half-way: files of the next snapshot but no marker.
    stopped = tmp_path / "table" / "v=00000002"
    stopped.mkdir()
    spark.range(100).toPandas().to_parquet(str(stopped / "part-0.parquet"))
    assert table.versions() == [1]
    assert sorted(r.n for r in table.read().collect()) == list(range(5))
    second = table.commit(spark.range(7).withColumnRenamed("id", "n"))
    assert table.versions() == [1, 2]
    assert sorted(r.n for r in second.collect()) == list(range(7))
