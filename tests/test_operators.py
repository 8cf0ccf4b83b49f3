"""Operators on rows the tests build: numbering within a key that holds
half of the rows, loading a CSV export with awkward fields, components of
a long chain and running totals with ties and NULLs."""

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
from support import assert_same_rows, duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.operators.graph import connected_components
from tablewright.operators.running import with_running_total
from tablewright.operators.versions import number_within_key
from tablewright.plans import jobs as J
from tablewright.sources.tables import POSTINGS_SCHEMA, read_postings_csv

COLUMNS = POSTINGS_SCHEMA.fieldNames()


def test_numbering_spreads_a_hot_key_and_stays_exact(spark):
    rng = random.Random(1)
    orders = [None] + [rng.randint(0, 10**9) for _ in range(50)]
    # Made-up rows: one key holds half of them; NULL keys, NULL and tied orders occur.
    rows = [
        ("hot" if i % 2 == 0 else (None if i % 7 == 0 else f"k{rng.randint(0, 500)}"), rng.choice(orders), i)
        for i in range(20000)
    ]
    df = spark.createDataFrame(rows, "k string, o long, id long")
    got = {r.id: r.rn for r in number_within_key(df, ["k"], "o", "rn", buckets=16).collect()}
    groups = defaultdict(list)
    for k, o, i in rows:
        groups[k].append((o is not None, o or 0, i))
    for members in groups.values():
        members.sort()
        first_place = {}
        for place, (present, o, _) in enumerate(members, 1):
            first_place.setdefault((present, o), place)
        size_of = defaultdict(int)
        for present, o, _ in members:
            size_of[(present, o)] += 1
        for present, o, i in members:
            lo = first_place[(present, o)]
            assert lo <= got[i] < lo + size_of[(present, o)], (i, got[i])
    per_key = defaultdict(set)
    for k, _, i in rows:
        per_key[k].add(got[i])
    for k, numbers in per_key.items():
        assert numbers == set(range(1, len(groups[k]) + 1)), k


def test_csv_export_loads_like_the_table(spark, tmp_path):
    frame = pq.read_table(os.path.join(tables_dir("odd"), "job_postings.parquet")).to_pandas()
    # Awkward but made-up field content: quotes, commas and a line break.
    frame.loc[frame.index[0], "job_description"] = 'Said "hello", then\nleft'
    path = str(tmp_path / "export.csv")
    frame.to_csv(path, index=True, na_rep="NaN")
    loaded = read_postings_csv(spark, path)
    assert loaded.columns == COLUMNS

    def blank_as_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]

    actual = blank_as_null(spark_rows(loaded))
    con = duckdb_connection(tables_dir("odd"))
    expected = duck_rows(con, J.LOAD_POSTINGS_SQL)
    first_id = int(frame["row_id"].iloc[0])
    expected = [
        tuple('Said "hello", then\nleft' if (c == "job_description" and r[0] == first_id) else v
              for c, v in zip(COLUMNS, r))
        for r in expected
    ]
    assert_same_rows(actual, blank_as_null(expected))


def test_components_settle_on_a_long_shuffled_chain(spark):
    n = 400
    order = list(range(n))
    random.Random(3).shuffle(order)
    # Made-up items in one long chain: neighbours along a shuffled order share
    # one attribute each, plus two items with no link at all.
    nodes = spark.createDataFrame([(f"p{i:04d}",) for i in range(n + 2)], "node string")
    links = [(f"p{order[k]:04d}", f"a{k}") for k in range(n - 1)]
    links += [(f"p{order[k + 1]:04d}", f"a{k}") for k in range(n - 1)]
    links += [(f"p{n + 1:04d}", "alone")]
    out = connected_components(nodes, spark.createDataFrame(links, "node string, attribute string"))
    got = {r.node: (r.component, r.component_size) for r in out.collect()}
    for i in range(n):
        assert got[f"p{i:04d}"] == ("p0000", n)
    assert got[f"p{n:04d}"] == (f"p{n:04d}", 1)
    assert got[f"p{n + 1:04d}"] == (f"p{n + 1:04d}", 1)


def test_running_total_shares_ties_and_skips_nulls(spark):
    rng = random.Random(5)
    # Made-up rows: repeated days per key, NULL values and a NULL key.
    rows = [
        (rng.choice(["a", "b", None]), rng.randint(1, 6), rng.choice([None, 1.0, 2.5, -1.0]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, d int, x double")
    got = sorted(
        (r.k or "", r.d, r.x if r.x is not None else float("nan"), r.total)
        for r in with_running_total(df, ["k"], "d", "x", "total").collect()
    )
    expected = []
    for k, d, x in rows:
        upto = [v for kk, dd, v in rows if kk == k and dd <= d and v is not None]
        expected.append((k or "", d, x if x is not None else float("nan"), sum(upto) if upto else None))
    expected.sort()
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2]
        if e[3] is None:
            assert g[3] is None
        else:
            assert math.isclose(g[3], e[3])
