"""Property-sales cleanup and reports against their SQL statements, plus
properties of the cleanup steps."""

import os

import pytest
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import housing as H

CASES = [
    (H.by_parcel_report, H.BY_PARCEL_SQL),
    (H.sale_date_report, H.SALE_DATE_SQL),
    (H.fill_candidates_report, H.FILL_CANDIDATES_SQL),
    (H.fill_address_report, H.FILL_ADDRESS_SQL),
    (H.split_property_report, H.SPLIT_PROPERTY_SQL),
    (H.split_owner_report, H.SPLIT_OWNER_SQL),
    (H.recode_vacant_report, H.RECODE_VACANT_SQL),
    (H.flag_duplicates_report, H.FLAG_DUPLICATES_SQL),
    (H.dedupe_report, H.DEDUPE_SQL),
    (H.clean_report, H.CLEAN_SQL),
    (H.vacant_value_counts_report, H.VACANT_VALUE_COUNTS_SQL),
    (H.parcel_address_conflicts_report, H.PARCEL_ADDRESS_CONFLICTS_SQL),
    (H.validate_sales_report, H.VALIDATE_SALES_SQL),
    (H.describe_report, H.DESCRIBE_NUMERIC_SQL),
    (H.price_by_city_report, H.PRICE_BY_CITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = tables_dir(folder)
    actual = spark_rows(query(spark, d))
    expected = duck_rows(duckdb_connection(d), sql)
    assert_same_rows(actual, expected)


def test_incremental_clean_equals_full_cleanup_after_each_stop(spark, tmp_path):
    sales = spark.read.parquet(f"{tables_dir('odd')}/housing_sales.parquet")
    batches = H.yearly_batches(sales)
    work = str(tmp_path / "incremental")
    # Stop after three years, then restart with all of them.
    partial = H.incremental_clean(batches[:3], work)
    received = batches[0][1]
    for _, b in batches[1:3]:
        received = received.unionByName(b)
    assert_same_rows(spark_rows(partial), spark_rows(H.clean(received)))
    final = H.incremental_clean(batches, work)
    expected = duck_rows(duckdb_connection(tables_dir("odd")), H.CLEAN_SQL)
    assert_same_rows(spark_rows(final), expected)
    applied = sorted(int(n.split("=")[1]) for n in os.listdir(f"{work}/touched"))
    assert applied == [y for y, _ in batches]
