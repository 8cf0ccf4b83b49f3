"""Exact order statistics of columns of any size.

The range that holds a wanted rank is cut into equal steps, the values in each
step are counted, and the step that holds the rank is the next range. Once a
range has few enough values, or only one distinct one, the rank is read off
there. Each round narrows a range a thousandfold. No task sees more than one
range of few values, however many distinct values a column has, and ties need no
special care.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.versions import number_within_key

STEPS = 1000
#: Most values that are put in order in one task.
SORTED_VALUES = 1 << 20


@dataclass(frozen=True)
class Range:
    """Values of a column from ``low`` to ``high``, ends included; ``before`` are
    smaller and ``inside`` are in it. NaN counts as the largest value."""

    name: str
    low: float
    high: float
    before: int
    inside: int

    def is_single(self) -> bool:
        return self.low == self.high or math.isnan(self.low)


def _in_ranges(values: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """(range, low, high, value) for each value and range that holds it."""
    listed = values.sparkSession.createDataFrame(
        [(k, r.name, r.low, r.high) for k, r in enumerate(ranges)],
        "range int, column_name string, low double, high double",
    )
    held = values.join(F.broadcast(listed), "column_name")
    return held.filter(F.col("value").between(F.col("low"), F.col("high"))).select("range", "low", "high", "value")


def _step() -> Column:
    """Number of the step that a value lies in; values without end have their own."""
    largest = sys.float_info.max
    low, high = F.greatest("low", F.lit(-largest)), F.least("high", F.lit(largest))
    # Halves, as the width of the range could be too large for a double.
    place = (F.col("value") / 2 - low / 2) / (high / 2 - low / 2)
    return (
        F.when(F.isnan("value"), STEPS + 2)
        .when(F.col("value") > largest, STEPS + 1)
        .when(F.col("value") < -largest, -1)
        .otherwise(F.floor(place * STEPS))
        .cast("int")
    )


def order_statistics(
    values: DataFrame, wanted: Mapping[Range, Sequence[int]], sorted_values: int = SORTED_VALUES
) -> dict[tuple[str, int], float]:
    """The values at the wanted ranks, from 0, by (column name, rank).

    ``values`` has (column_name, value), and ``wanted`` the ranks per column,
    each given by the range of all its non-null values.
    """
    held = {(whole.name, rank): whole for whole, ranks in wanted.items() for rank in ranks}
    while wide := sorted({r for r in held.values() if r.inside > sorted_values and not r.is_single()}, key=repr):
        counts = (
            _in_ranges(values, wide)
            .groupBy("range", _step().alias("step"))
            .agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        )
        steps: dict[Range, list[Range]] = {}
        for row in counts.orderBy("range", "step").collect():
            whole = wide[row["range"]]
            own = steps.setdefault(whole, [])
            before = own[-1].before + own[-1].inside if own else whole.before
            own.append(Range(whole.name, row["low"], row["high"], before, row["n"]))
        for (name, rank), whole in held.items():
            if whole in steps:
                held[name, rank] = next(r for r in steps[whole] if rank < r.before + r.inside)
    narrow = sorted({r for r in held.values() if not r.is_single()}, key=repr)
    found = {}
    if narrow:
        ranks = [sorted({rank - r.before for (_, rank), own in held.items() if own == r}) for r in narrow]
        up_to = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        places = _in_ranges(values, narrow).groupBy("range", "value").agg(F.count("value").alias("n"))
        places = places.withColumn("end", F.sum("n").over(up_to))
        own_ranks = F.get(F.array(*[F.array(*map(F.lit, own)) for own in ranks]), F.col("range"))
        here = F.filter(own_ranks, lambda rank: (rank < F.col("end")) & (rank >= F.col("end") - F.col("n")))
        for row in places.select("range", "value", F.explode(here).alias("rank")).collect():
            whole = narrow[row["range"]]
            found[whole, whole.before + row["rank"]] = row["value"]
    return {(name, rank): found.get((own, rank), own.low) for (name, rank), own in held.items()}


def median_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, median) of the non-null values per key, halfway between the two middle
    ones if their number is even.

    Values are numbered within their key by ranges, so a key that holds a large
    share of all rows is spread over many tasks, however many distinct values it has.
    """
    known = df.select(*keys, value).dropna(subset=[*keys, value])
    counts = known.groupBy(*keys).agg(F.count(value).alias("__n"))
    numbered = number_within_key(known, keys, value, "__place").join(counts, list(keys))
    middle = numbered.filter(F.abs(2 * F.col("__place") - F.col("__n") - 1) <= 1)
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"))
