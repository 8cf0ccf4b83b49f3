"""Connected components of items linked through shared attribute values
(for example parcels sharing an owner).

Item pairs are never built. Each attribute value links its items to the
smallest of them, a star whose size is the number of its items, so an
attribute shared by very many items adds edges linear in their number. The
components of that graph are found with the alternating large-star and
small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii
("Connected Components in MapReduce and Beyond", SoCC 2014), which settle
in O(log^2 n) rounds; each step is an aggregate and a join.

Every round's edges are written to a fresh folder under the shared
checkpoint folder and read back. That cuts the plan's lineage (a plain
``checkpoint`` keeps the old plan's constraints, which grow round after
round) and lets a lost executor be recovered from the last written round.
"""

from __future__ import annotations

import uuid
from itertools import count as count_from

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import shared_dir
from tablewright.sources.sinks import write_and_read


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct edges (a < b) from (x, y) pairs, self-loops dropped."""
    return (
        pairs.filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest
    neighbour (or itself)."""
    directed = _both_ways(edges)
    smallest = directed.groupBy("u").agg(F.min("v").alias("m"))
    hub = F.least(F.col("u"), F.col("m"))
    linked = directed.filter(F.col("v") > F.col("u")).join(smallest, "u")
    return _undirected(linked.select(F.col("v").alias("x"), hub.alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).filter(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u")
    neighbours = linked.select(F.col("v").alias("x"), F.col("m").alias("y"))
    selves = smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _undirected(neighbours.unionByName(selves))


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    node: str = "node",
    attribute: str = "attribute",
) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``links`` has (``node``, ``attribute``)
    pairs, and two nodes are connected when they share an attribute value,
    directly or through other nodes. Returns (node, component,
    component_size); a node without links is its own component of size 1.
    """
    spark = nodes.sparkSession
    work = f"{shared_dir(spark)}/components/{uuid.uuid4().hex}"
    pairs = links.select(F.col(node).alias("n"), F.col(attribute).alias("t")).distinct()
    centres = pairs.groupBy("t").agg(F.min("n").alias("c"))
    stars = pairs.join(centres, "t").select(F.col("n").alias("x"), F.col("c").alias("y"))
    edges = write_and_read(_undirected(stars), f"{work}/round=0")
    count = edges.count()
    for r in count_from(1):
        stepped = write_and_read(_small_star(_large_star(edges)), f"{work}/round={r}")
        new_count = stepped.count()
        same = new_count == count and stepped.join(edges, ["a", "b"], "left_anti").limit(1).count() == 0
        edges, count = stepped, new_count
        if same:
            break
    hubs = _both_ways(edges).groupBy("u").agg(F.min("v").alias("m"))
    labelled = (
        nodes.select(F.col(node).alias("n"))
        .distinct()
        .join(hubs, F.col("n") == F.col("u"), "left")
        .select("n", F.least(F.col("n"), F.coalesce(F.col("m"), F.col("n"))).alias("component"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        F.col("n").alias(node), "component", "component_size"
    )
