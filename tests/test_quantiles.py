"""Order statistics of columns that are narrowed down step by step."""

import math
import random

import pytest

from tablewright.operators.profile import describe_numeric
from tablewright.operators.quantiles import Range, order_statistics

RNG = random.Random(7)
COLUMNS = {
    "distinct": [RNG.random() for _ in range(4000)],
    "ties": [float(RNG.choice([1, 2, 2, 2, 2, 3])) for _ in range(4000)],
    "equal": [5.0] * 4000,
    "wide": [RNG.choice([-1, 1]) * 10.0 ** RNG.uniform(-6, 6) for _ in range(4000)],
    "endless": [RNG.choice([math.inf, -math.inf, math.nan, 1.0, 2.5]) for _ in range(4000)],
}


@pytest.mark.parametrize("sorted_values", [5, 300, 1 << 20])
def test_every_rank_is_found_with_few_values_in_a_task(spark, sorted_values):
    rows = [(name, value) for name, values in COLUMNS.items() for value in values] + [("ties", None)]
    table = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    ordered = {name: sorted(values, key=lambda v: (math.isnan(v), v)) for name, values in COLUMNS.items()}
    ranks = [0, 1, 999, 1000, 2000, 3998, 3999]
    wanted = {Range(name, own[0], own[-1], 0, len(own)): ranks for name, own in ordered.items()}
    found = order_statistics(table, wanted, sorted_values)
    for name, own in ordered.items():
        assert [repr(found[name, rank]) for rank in ranks] == [repr(own[rank]) for rank in ranks], name


def test_summary_of_few_and_no_values(spark):
    table = spark.createDataFrame([(1, None), (2, None), (4, None)], "a int, b double")
    found = {r["column_name"]: tuple(r)[1:] for r in describe_numeric(table, ["a", "b"]).collect()}
    assert found["a"] == pytest.approx((3, 7 / 3, 1.5275252316519468, 1, 1.5, 2, 3, 4))
    assert found["b"] == (0, None, None, None, None, None, None, None)
