"""Queries whose result SQL does not state exactly: checked against
brute-force computations and the error bounds they promise."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from support import duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import epidemic as E
from tablewright.plans import housing as H
from tablewright.plans import jobs as J


def _frame(folder, name):
    return pq.read_table(os.path.join(tables_dir(folder), f"{name}.parquet")).to_pandas()


def _owner_groups_by_union_find(sales) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in sales["ParcelID"].dropna():
        parent.setdefault(p, p)
    owners = defaultdict(list)
    for p, o in zip(sales["ParcelID"], sales["OwnerName"]):
        if p is not None and o is not None:
            owners[o.strip(" ").lower()].append(p)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owner_groups_match_union_find(spark, folder):
    expected = _owner_groups_by_union_find(_frame(folder, "housing_sales"))
    actual = {r[0]: (r[1], r[2]) for r in spark_rows(H.owner_groups_report(spark, tables_dir(folder)))}
    assert actual == expected


def test_sales_by_owner_group_match_brute_force(spark):
    sales = _frame("odd", "housing_sales")
    groups = _owner_groups_by_union_find(sales)
    prices = defaultdict(list)
    counts = defaultdict(int)
    for p, price in zip(sales["ParcelID"], sales["SalePrice"]):
        if p is None:
            continue
        counts[groups[p]] += 1
        if not math.isnan(price):
            prices[groups[p]].append(price)
    rows = spark_rows(H.sales_by_owner_group_report(spark, tables_dir("odd")))
    assert {(r[0], r[1]) for r in rows} == set(counts)
    for group_id, size, n, n_prices, total, mean, median in rows:
        vals = sorted(prices[(group_id, size)])
        assert n == counts[(group_id, size)] and n_prices == len(vals)
        if vals:
            assert math.isclose(total, sum(vals)) and math.isclose(mean, sum(vals) / len(vals))
            mid = (len(vals) - 1) / 2
            lo, hi = math.floor(mid), math.ceil(mid)
            assert math.isclose(median, vals[lo] + (mid - lo) * (vals[hi] - vals[lo]))
        else:
            assert total is None and mean is None and median is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_count_present_values(spark, folder):
    d = tables_dir(folder)
    con = duckdb_connection(d)
    sales = H.profile_report(spark, d)
    rows = {r[0]: r[1:] for r in spark_rows(sales)}
    table = spark.read.parquet(os.path.join(d, "housing_sales.parquet"))
    assert set(rows) == set(table.columns)
    n = con.execute("SELECT count(*) FROM housing_sales").fetchone()[0]
    for name, dtype in table.dtypes:
        present = con.execute(f'SELECT count("{name}") FROM housing_sales').fetchone()[0]
        assert rows[name] == (dtype, present, n), name

    postings = {r[0]: r[1:] for r in spark_rows(J.profile_report(spark, d))}
    raw = spark.read.parquet(os.path.join(d, "job_postings.parquet"))
    assert set(postings) == set(raw.columns) - {"row_id"}
    n = con.execute("SELECT count(*) FROM job_postings").fetchone()[0]
    for name, dtype in raw.dtypes:
        if name == "row_id":
            continue
        test = f'"{name}" IS NOT NULL' + (f' AND NOT isnan("{name}")' if dtype == "double" else "")
        present = con.execute(f"SELECT count(*) FROM job_postings WHERE {test}").fetchone()[0]
        assert postings[name] == (dtype, present, n), name


def _within_rank_error(values, answer, q, tolerance=0.01):
    n = len(values)
    below = sum(v < answer for v in values)
    at_or_below = sum(v <= answer for v in values)
    return answer in values and below <= q * n + tolerance * n and at_or_below >= q * n - tolerance * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_stay_within_rank_error(spark, folder):
    d = tables_dir(folder)
    con = duckdb_connection(d)
    cases = duck_rows(
        con,
        "SELECT location, list(new_cases) FROM covid_deaths "
        "WHERE trim(continent) <> '' AND new_cases IS NOT NULL GROUP BY location",
    )
    values = {loc: vals for loc, vals in cases}
    result = spark_rows(E.approx_case_quantiles_report(spark, d))
    assert {r[0] for r in result} == set(values)
    for loc, n, median, p90 in result:
        assert n == len(values[loc])
        assert _within_rank_error(values[loc], median, 0.5)
        assert _within_rank_error(values[loc], p90, 0.9)

    prices = duck_rows(
        con, "SELECT LandUse, list(SalePrice) FROM housing_sales WHERE SalePrice IS NOT NULL GROUP BY LandUse"
    )
    price_values = {k: v for k, v in prices}
    for land_use, n, p25, p50, p75 in spark_rows(H.approx_price_quantiles_report(spark, d)):
        vals = price_values[land_use]
        assert n == len(vals)
        for q, answer in ((0.25, p25), (0.5, p50), (0.75, p75)):
            assert _within_rank_error(vals, answer, q)

    salaries = duck_rows(
        con,
        J._POPULATIONS_SQL
        + "SELECT region, list(mean_salary) FROM final "
        "WHERE region IS NOT NULL AND mean_salary IS NOT NULL GROUP BY region",
    )
    salary_values = {k: v for k, v in salaries}
    result = spark_rows(J.approx_salary_quantiles_report(spark, d))
    assert {r[0] for r in result} == set(salary_values)
    for region, n, p25, p50, p75 in result:
        vals = salary_values[region]
        assert n == len(vals)
        for q, answer in ((0.25, p25), (0.5, p50), (0.75, p75)):
            assert _within_rank_error(vals, answer, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_listings_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = duck_rows(
        duckdb_connection(d),
        "SELECT city, count(*), count(DISTINCT job_id) FROM job_postings WHERE city IS NOT NULL GROUP BY city",
    )
    expected = {c: (n, k) for c, n, k in exact}
    result = spark_rows(J.approx_distinct_listings_report(spark, d))
    assert {r[0] for r in result} == set(expected)
    for city, postings, estimate in result:
        n, k = expected[city]
        assert postings == n
        assert math.fabs(estimate - k) <= 0.05 * k, city
