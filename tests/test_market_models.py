"""Price index, comparable sales and salary factors against plain
re-computations, and the laws they keep."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.plans import housing as H
from tablewright.plans import housing_market as M
from tablewright.plans import jobs as J
from tablewright.plans import salary_factors as S


def _quarter(day):
    return day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)


def _index_by_lstsq(rows):
    """(quarter, base, index, pairs) from (parcel, date, id, price) rows."""
    sales = defaultdict(list)
    for parcel, day, sale, price in rows:
        if parcel is not None and price is not None and 0 < price < math.inf:
            sales[parcel].append((day, sale, price))
    pairs = []
    for own in sales.values():
        own.sort()
        pairs += [(_quarter(a[0]), _quarter(b[0]), math.log(b[2] / a[2])) for a, b in zip(own, own[1:])]
    pairs = [p for p in pairs if p[0] != p[1]]
    base = {q: q for a, b, _ in pairs for q in (a, b)}
    for _ in base:
        for a, b, _ in pairs:
            base[a] = base[b] = min(base[a], base[b])
    quarters = sorted(base)
    matrix = np.zeros((len(pairs) + len(quarters), len(quarters)))
    for k, (a, b, _) in enumerate(pairs):
        matrix[k, quarters.index(b)] += 1
        matrix[k, quarters.index(a)] -= 1
    for k, q in enumerate(quarters):
        matrix[len(pairs) + k, k] = base[q] == q
    level = np.linalg.lstsq(matrix, np.array([r for _, _, r in pairs] + [0.0] * len(quarters)), rcond=None)[0]
    counts = Counter(q for a, b, _ in pairs for q in (a, b))
    return [(q, base[q], 100 * math.exp(b), counts[q]) for q, b in zip(quarters, level)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_index_equals_plain_least_squares(spark, folder):
    cleaned = H.clean_report(spark, tables_dir(folder)).select("ParcelID", "SaleDate", "UniqueID", "SalePrice")
    assert_same_rows(spark_rows(M.price_index_report(spark, tables_dir(folder))), _index_by_lstsq(spark_rows(cleaned)), 7)


def test_price_index_keeps_separate_sets_apart_and_ignores_the_unit(spark):
    day = dt.date.fromisoformat
    rows = [
        ("a", day("2015-01-05"), 1, 100.0), ("a", day("2015-03-01"), 2, 110.0), ("a", day("2015-07-01"), 3, 220.0),
        ("b", day("2015-02-05"), 4, 50.0), ("b", day("2015-08-01"), 5, 50.0), ("b", day("2015-08-01"), 6, 70.0),
        ("c", day("2018-01-05"), 7, 10.0), ("c", day("2018-05-05"), 8, 11.0), ("c", day("2019-05-05"), 9, float("nan")),
        (None, day("2018-01-05"), 10, 10.0), (None, day("2018-05-05"), 11, 99.0), ("d", day("2013-05-05"), 12, 1.0),
    ]
    schema = "ParcelID string, SaleDate date, UniqueID long, SalePrice double"
    found = spark_rows(M.price_index(spark.createDataFrame(rows, schema)))
    assert_same_rows(found, _index_by_lstsq(rows))
    assert {r[1] for r in found} == {day("2015-01-01"), day("2018-01-01")}
    assert dict((r[0], r[2]) for r in found)[day("2015-07-01")] == pytest.approx(100 * math.sqrt(2))
    dearer = spark.createDataFrame([(*r[:3], r[3] * 7) for r in rows], schema)
    assert_same_rows(spark_rows(M.price_index(dearer)), found)
    assert M.price_index(dearer.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparables_match_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(spark_rows(M.comparables_report(spark, d)), duck_rows(duckdb_connection(d), M.COMPARABLES_SQL))


FACTOR_ROWS_SQL = J.FINAL_POPULATION_SQL.replace("SELECT * FROM final", """
SELECT row_id, ln(mean_salary), experience_required, region,
       (SELECT list(DISTINCT t.facet || ':' || t.term) FROM posting_terms t
        WHERE t.facet = 'specialization' AND contains(lower(f.job_specializations), lower(t.term))
           OR t.facet = 'qualification' AND contains(lower(f.qualification), lower(t.term))
           OR t.facet = 'skill' AND regexp_matches(f.skills_required, '(?i)' || t.term))
FROM final f WHERE mean_salary > 0 AND isfinite(mean_salary) AND experience_required IS NOT NULL""")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_factors_equal_plain_ridge_regression(spark, folder):
    con = duckdb_connection(tables_dir(folder))
    rows = duck_rows(con, FACTOR_ROWS_SQL)
    names = {f"{f}:{t}" for f, t in duck_rows(con, "SELECT facet, term FROM posting_terms WHERE facet IN ('specialization', 'qualification', 'skill')")}
    names = [*sorted(names | {f"region:{r[3]}" for r in rows if r[3] is not None}), "experience:years"]
    x = np.zeros((len(rows), len(names)))
    for k, (_, _, years, region, matched) in enumerate(rows):
        x[k, -1] = years
        for name in [*(matched or []), *([f"region:{region}"] if region is not None else [])]:
            x[k, names.index(name)] = 1
    y = np.array([r[1] for r in rows])
    # The penalty as further rows; centring both sides frees the intercept of it.
    stacked = np.vstack([x - x.mean(axis=0), np.eye(len(names))])
    effect = np.linalg.lstsq(stacked, np.append(y - y.mean(), np.zeros(len(names))), rcond=None)[0]
    expected = {n: (int(c), 100 * math.expm1(b)) for n, c, b in zip(names, np.count_nonzero(x, axis=0), effect)}
    found = {f"{r[0]}:{r[1]}": r[2:] for r in spark_rows(S.salary_factors_report(spark, tables_dir(folder)))}
    assert found.keys() == expected.keys()
    for name, (count, percent) in expected.items():
        assert found[name][0] == count and found[name][1] == pytest.approx(percent, rel=1e-7, abs=1e-9)
