"""Small least-squares problems whose sums Spark has gathered.

Both solvers take aggregates that don't grow with the rows behind them: one
entry per pair of nodes or of factors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np


def connected_sets(edges: Iterable[tuple[Hashable, Hashable]]) -> list[list]:
    """The nodes of the edges, grouped by connection, each group sorted."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    groups, seen = [], set()
    for start in sorted(near):
        if start in seen:
            continue
        group, waiting = {start}, [start]
        while waiting:
            new = near[waiting.pop()] - group
            group |= new
            waiting += new
        seen |= group
        groups.append(sorted(group))
    return groups


def levels(steps: Mapping[tuple[Hashable, Hashable], tuple[int, float]]) -> dict[Hashable, tuple[Hashable, float]]:
    """(first node of its connected set, level) for each node.

    ``steps`` maps a pair of different nodes (a, b) to the number of observed
    differences, level of b less level of a, and their sum. The levels minimise
    the squared errors of all differences; the first node of each set is at 0.
    """
    found = {}
    for group in connected_sets(steps):
        place = {node: k for k, node in enumerate(group)}
        weights, sums = np.zeros((len(group), len(group))), np.zeros(len(group))
        for (a, b), (count, total) in steps.items():
            if a in place:
                i, j = place[a], place[b]
                weights[[i, j], [i, j]] += count
                weights[[i, j], [j, i]] -= count
                sums[i] -= total
                sums[j] += total
        rest = np.linalg.solve(weights[1:, 1:], sums[1:])
        found |= {node: (group[0], float(level)) for node, level in zip(group, [0.0, *rest])}
    return found


def ridge(
    products: Mapping[tuple[Hashable, Hashable], float],
    factors: Sequence[Hashable],
    intercept: Hashable,
    response: Hashable,
    penalty: float = 1.0,
) -> dict[Hashable, float]:
    """Effect of each factor on the response, with an intercept.

    ``products`` has the sum over all rows of the product of two columns, under
    either order of their names; missing pairs are 0. The effects minimise the
    squared errors plus ``penalty`` times the squared effects; the intercept
    isn't penalised. Without rows every effect is 0.
    """
    names = [intercept, *factors]
    place = {name: k for k, name in enumerate(names)}
    left, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for (a, b), total in products.items():
        if a == response and b == response:
            continue
        if response in (a, b):
            right[place[b if a == response else a]] = total
        else:
            left[place[a], place[b]] = left[place[b], place[a]] = total
    if not left[0, 0]:
        return dict.fromkeys(factors, 0.0)
    left[range(1, len(names)), range(1, len(names))] += penalty
    return dict(zip(factors, np.linalg.solve(left, right)[1:].tolist()))
