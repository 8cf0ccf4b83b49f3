"""Groups of documents whose word shingles overlap, by an exact similarity.

Equal shingle sets are reduced to one representative each. Of every set, keys
are kept that similar sets share: each hashes four of its minimum hashes. Then

1. Partition: a set joins the group of the set it shares most keys with, among
   the smallest ids of those keys. The link to that set is verified at once,
   which already connects families of near copies, however large.
2. A matrix of groups and keys tells which groups a set must be held against:
   those that have at least two of its keys, and members not yet connected to it.
3. Bound: a group's union of shingles limits how much the set can share with any
   member. Texts that have only a passage in common fail here, all at once.
4. Open: only in groups that pass are the members' own shingles counted.

Two sets with a similarity of 0.75 share fewer than two of the 64 keys with a
chance below one in a hundred million, more similar ones with a far smaller one.
Every link has been verified on the texts.
"""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, text_parts
from tablewright.llm.shingles import mixed, window_hashes, words_of
from tablewright.operators.graph import connected_components
from tablewright.session import work_path
from tablewright.sources.sinks import write_and_read

_KEYS, _PER_KEY = 64, 4
_HASHES = _KEYS * _PER_KEY
_MIN_KEYS = 2
_KEPT_TEXTS = 64
#: Sets that one task holds of a group, and against it, at a time.
_PART = 1024


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, A-Z in lower case."""
    return [np.unique(h) for h in window_hashes((words_of(t, fold_case=True) for t in texts), width)]


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """Keys of sets that are not empty, a row per set."""
    seeds = mixed(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).astype(np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((_HASHES, len(sets)), np.uint64)
    for k in range(_HASHES):
        least[k] = np.minimum.reduceat((values ^ seeds[k]) * (seeds[_HASHES + k] | np.uint32(1)), first)
    keys = np.repeat(np.arange(1, _KEYS + 1, dtype=np.uint64)[:, None], len(sets), axis=1)
    for part in range(_PER_KEY):
        keys = mixed(keys + least[part::_PER_KEY])
    return keys.T.astype(np.int64)


def _links_to_group(members: pa.Table, asking: pa.Table, percent: int, width: int) -> pa.Table:
    """(a, b) links from the asking sets to members of a group, one for each
    component of members with a smaller number than the asking set's own."""
    found: list[tuple[int, int]] = []
    sets = shingle_sets(members["text"].to_pylist(), width) if len(asking) else []
    if sets:
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
        ids, components = members["id"].to_numpy(), members["component"].to_numpy()
        texts = shingle_sets(asking["text"].to_pylist(), width)
        for own, name, component in zip(texts, asking["id"].to_pylist(), asking["component"].to_pylist()):
            first = np.searchsorted(shingles, own)
            count = np.searchsorted(shingles, own, side="right") - first
            if np.count_nonzero(count) * (100 + percent) < percent * (len(own) + sizes.min()):
                continue
            hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[hits], minlength=len(sets))
            linked = common * (100 + percent) >= percent * (len(own) + sizes)
            linked &= components < component
            _, one_each = np.unique(components[linked], return_index=True)
            found += [(name, int(other)) for other in ids[linked][one_each]]
    return pa.table([[a for a, _ in found], [b for _, b in found]], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _verified(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The (a, b) pairs whose shingle sets have the similarity asked for. The
    pairs come sorted by ``b``, so a text in many pairs is split once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: OrderedDict[int, np.ndarray] = OrderedDict()
        for batch in batches:
            a, b = batch["a"].to_pylist(), batch["b"].to_pylist()
            linked = []
            for k, (x, y) in enumerate(zip(a, b)):
                if y not in kept:
                    kept[y] = shingle_sets([batch["text_b"][k].as_py()], width)[0]
                    if len(kept) > _KEPT_TEXTS:
                        kept.popitem(last=False)
                one, other = shingle_sets([batch["text_a"][k].as_py()], width)[0], kept[y]
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``width``-word shingles; ``component_id`` is the smallest id that a
    document reaches over links, its own included. ``percent`` must be 75 or
    more, for which the keys are made. A text of fewer words has one shingle, a
    text without words, or null, has none and no links. Ids are integers; rows
    that repeat an id stay.
    """
    if percent < 75:
        raise ValueError("similarities under 75% are not supported")
    spark = docs.sparkSession
    work = work_path(spark, "similar", uuid.uuid4().hex)
    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_parts(batches, 1 << 20):
            sets = shingle_sets(texts, width)
            counts = np.array([len(s) for s in sets])
            some = np.flatnonzero(counts)
            keys = np.zeros((len(sets), _KEYS), np.int64)
            if len(some):
                keys[some] = _keys([sets[k] for k in some])
            digests = [int(mixed(s * np.uint64(0x9E3779B97F4A7C15)).sum() & np.uint64((1 << 63) - 1)) for s in sets]
            sums = [int(s.sum() >> np.uint64(1)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(counts),
                    pa.array(sums, pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * _KEYS, pa.array(keys.ravel())),
                ],
                ["id", "n", "set1", "set2", "keys"],
            )

    sketched = write_and_read(
        rows.mapInArrow(sketch, "id long, n long, set1 long, set2 long, keys array<long>"), f"{work}/sketches"
    )
    same = ["n", "set1", "set2"]
    firsts = sketched.filter("n > 0").groupBy(same).agg(F.min("id").alias("first"))
    sets = sketched.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").select("id", "keys")

    # Keys that two sets share, with the smallest id among those that have them.
    keyed = sets.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("last")).filter("least < last")
    members = write_and_read(keyed.join(shared.select("key", "least"), "key"), f"{work}/members")

    chosen = members.filter("id > least").groupBy("id", "least").count()
    chosen = chosen.groupBy("id").agg(F.max(F.struct("count", (-F.col("least")).alias("b")))["b"].alias("b"))
    nearest = write_and_read(chosen.select(F.col("id").alias("a"), (-F.col("b")).alias("b")), f"{work}/nearest")
    first_links = write_and_read(_verified(nearest, rows, percent, width), f"{work}/first_links")
    nodes = members.select(F.col("id").alias("node")).distinct()
    connected = _components(nodes, first_links)

    # The group of a set is that of the nearest set it was given, linked or not.
    grouped = (
        connected.join(nearest.withColumnRenamed("a", "node"), "node", "left")
        .select(F.col("node").alias("id"), "component", F.coalesce("b", "node").alias("group"))
    )
    members = write_and_read(members.select("id", "key").join(grouped, "id"), f"{work}/grouped")
    split = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    undecided = members.join(split.select("key"), "key", "left_semi")
    matrix = undecided.select("group", "key").distinct()
    near = undecided.select("id", "component", "key").join(matrix, "key").groupBy("id", "component", "group").count()
    near = near.filter(F.col("count") >= _MIN_KEYS).drop("count")
    held = undecided.select("id", "component", "group").distinct()
    sizes = held.groupBy("group").agg(F.count("*").alias("held"), F.min("component").alias("least"))
    asking = write_and_read(near.join(sizes, "group").filter("component > least"), f"{work}/asking")
    sizes = asking.groupBy("group", "held").agg(F.count("*").alias("asking"))

    # A large group meets those that ask in parts of bounded size.
    own = lambda count: F.pmod(F.xxhash64("id"), F.ceil(F.col(count) / _PART)).alias(count)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / _PART) - 1)).alias(count)
    held = held.join(sizes, "group").select("id", "component", "group", own("held"), "asking")
    held = held.select("id", "component", "group", "held", every("asking"))
    asking = asking.join(sizes.select("group", "asking"), "group").select("id", "component", "group", "held", own("asking"))
    asking = asking.select("id", "component", "group", every("held"), "asking")
    parts = ["group", "held", "asking"]
    more_links = (
        held.join(rows, "id")
        .groupBy(parts)
        .cogroup(asking.join(rows.toDF("id", "text"), "id").toDF(*asking.columns, "text").groupBy(parts))
        .applyInArrow(lambda members, asking: _links_to_group(members, asking, percent, width), "a long, b long")
    )
    links = write_and_read(first_links.unionByName(more_links), f"{work}/links")
    components = _components(nodes, links)

    found = firsts.join(components, firsts["first"] == components["node"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return sketched.select("id", *same).join(found, same, "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) over (a, b) links, each taken as one shared value."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("attribute"))
    return connected_components(nodes, ends).select("node", "component")
