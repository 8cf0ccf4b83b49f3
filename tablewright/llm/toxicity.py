"""Toxicity of texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the words that tell toxic examples
from others, so what a text is about doesn't count, and one term that every text
has. By that term a text with few telling words is nearest to the examples that
have none. The nearest examples by cosine vote, each by its similarity, and are
given as evidence.

The search is exact. An inverted index holds, per word, the examples in blocks
with each block's largest weight. These bound the similarity of a whole block,
and blocks are opened from the highest bound down until no other can matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, text_parts

_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 64
# More than single precision can lose in a cosine.
_ROUNDING = np.float32(1e-5)


def word_counts(text: str | None) -> Counter[str]:
    return Counter(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Word numbers and weights, the weights of the examples by block, word and
    place in the block, and the toxic share of the examples that have none of
    the words. Number 0 is the term of every text."""

    idf: dict[str, float]
    words: dict[str, int]
    common: float
    ids: list
    toxic: np.ndarray
    importance: np.ndarray
    index: np.ndarray
    block_max: np.ndarray
    plain_share: float
    plain_importance: float

    def vector(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights of a text, with length 1."""
        own = [(0, self.common)] + [(self.words[w], (1 + np.log(counts[w])) * self.idf[w]) for w in counts.keys() & self.words.keys()]
        numbers = np.array([n for n, _ in own], np.int64)
        weights = np.array([w for _, w in own])
        order = np.argsort(numbers)
        return numbers[order], weights[order] / np.linalg.norm(weights)

    def nearest(self, words: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples. Cosines have six
        decimals, and ties go to the earlier example."""
        weights = weights.astype(np.float32)
        bounds = weights @ self.block_max[words] + _ROUNDING
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.empty(0, np.int64), np.empty(0, np.float32)
        opened, step = 0, 2
        while opened < len(order) and (len(cosines) < count or bounds[order[opened]] >= cosines[-1]):
            blocks = order[opened : opened + step]
            if len(cosines) == count:
                blocks = blocks[bounds[blocks] >= cosines[-1]]
            scores = np.round(weights @ self.index[blocks[:, None], words], 6)
            block, place = np.nonzero(scores > (cosines[-1] - _ROUNDING if len(cosines) == count else 0))
            found = np.append(found, blocks[block] * _BLOCK + place)
            cosines = np.append(cosines, scores[block, place])
            best = np.lexsort((found, -cosines))[:count]
            found, cosines = found[best], cosines[best]
            opened, step = opened + step, 2 * step
        return found, cosines


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_label: int = 4000,
) -> ToxicityModel:
    """Index the labelled examples.

    Of each label, 0 and 1, at most ``examples_per_label`` rows are used, those
    that come first by the hash of their id; their votes count as much as all
    rows of the label. A word is used if its presence depends on the label by a
    log-likelihood ratio that none of so many words would reach by chance. Rows
    without a label or text are passed over; without examples every score is 0.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    totals = dict(rows.groupBy("toxic").count().collect())
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id")
    picked = rows.select("id", "toxic").withColumn("n", F.row_number().over(order))
    picked = picked.filter(F.col("n") <= examples_per_label).select("id")
    sample = rows.join(F.broadcast(picked), "id", "left_semi").select(F.struct("id", "toxic").alias("id"), "text")
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_parts(batches):
            counts = [word_counts(t) for t in texts]
            index = pa.array([k for k, c in enumerate(counts) for _ in c], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    keys.field("id").take(index),
                    keys.field("toxic").take(index),
                    pa.array([w for c in counts for w in c], pa.string()),
                    pa.array([n for c in counts for n in c.values()], pa.int64()),
                ],
                ["id", "toxic", "word", "n"],
            )

    found = sample.mapInArrow(count, f"id {id_type}, toxic int, word string, n long")
    size = {label: min(totals.get(label, 0), examples_per_label) for label in (0, 1)}
    documents = sum(size.values())
    if not documents:
        return _index(pd.DataFrame({"id": [], "toxic": [], "word": [], "n": []}), {}, totals, size)
    both = F.col("in_clean") + F.col("in_toxic")

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    ratio = sum(
        surprise(F.col(name), both * size[label] / documents)
        + surprise(size[label] - F.col(name), (documents - both) * size[label] / documents)
        for label, name in enumerate(("in_clean", "in_toxic"))
    )
    per_word = found.groupBy("word").agg(
        F.sum(1 - F.col("toxic")).alias("in_clean"), F.sum("toxic").alias("in_toxic")
    )
    distinct = per_word.count()
    telling = per_word.filter(ratio > 2 * np.log(distinct + 1)).select("word", both.alias("documents"))
    # Both results are bounded by the number of examples.
    idf = {w: float(np.log(1 + documents / n)) for w, n in telling.collect()}
    vectors = found.join(F.broadcast(telling), "word", "left_semi").orderBy("id").toPandas()
    return _index(vectors, idf, totals, size)


def _index(vectors: pd.DataFrame, idf: dict[str, float], totals: dict[int, int], size: dict[int, int]) -> ToxicityModel:
    words = {w: k for k, w in enumerate(sorted(idf), 1)}
    common = 0.7 * float(np.median(list(idf.values()))) if idf else 1.0
    importance = {label: totals.get(label, 0) / max(1, size[label]) for label in (0, 1)}
    examples = vectors.drop_duplicates("id")
    position = vectors["id"].map(dict(zip(examples["id"], range(len(examples))))).to_numpy(np.int64)
    word = vectors["word"].map(words).to_numpy(np.int64)
    weight = (1 + np.log(vectors["n"].to_numpy(float))) * vectors["word"].map(idf).to_numpy(float)
    each = np.arange(len(examples))
    position, word = np.append(each, position), np.append(np.zeros_like(each), word)
    weight = np.append(np.full(len(each), common), weight)
    weight /= np.sqrt(np.bincount(position, weight**2, len(examples)))[position]
    index = np.zeros((len(examples) // _BLOCK + 1, len(words) + 1, _BLOCK), np.float32)
    index[position // _BLOCK, word, position % _BLOCK] = weight
    toxic = examples["toxic"].to_numpy(float)
    plain = {label: importance[label] * (size[label] - np.count_nonzero(toxic == label)) for label in (0, 1)}
    return ToxicityModel(
        idf,
        words,
        common,
        examples["id"].tolist(),
        toxic,
        np.where(toxic == 1, importance[1], importance[0]),
        index,
        index.max(axis=2).T.copy(),
        plain[1] / max(1, plain[0] + plain[1]),
        importance[0] or 1.0,
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    neighbours: int = 15,
) -> DataFrame:
    """(id, score, evidence) for every document.

    ``score`` is the toxic share of the votes of ``neighbours`` examples. The
    examples that have no telling word are all equally near and vote together,
    by the toxic share among them; a text without such words, null or empty,
    gets that share. ``evidence`` lists the neighbours
    as (id, toxic, similarity), nearest first. Repeated rows stay.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, nobody = known.value, (np.empty(0, np.int64), np.empty(0))
        for ids, texts in text_parts(batches):
            scores, evidence = [], []
            for text in texts:
                words, weights = model.vector(word_counts(text))
                plain = weights[0]
                found, cosines = model.nearest(words, weights, neighbours) if len(words) > 1 else nobody
                nearer = cosines > plain
                found, cosines = found[nearer], cosines[nearer]
                votes = cosines * model.importance[found]
                rest = (neighbours - len(found)) * plain * model.plain_importance
                share = (votes @ model.toxic[found] + rest * model.plain_share) / (votes.sum() + rest)
                # The two sums round differently.
                scores.append(min(1.0, float(share)))
                evidence.append(
                    [
                        {"id": str(model.ids[k]), "toxic": int(model.toxic[k]), "similarity": float(c)}
                        for k, c in zip(found, cosines)
                    ]
                )
            kinds = pa.list_(pa.struct([("id", pa.string()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(scores, pa.float64()), pa.array(evidence, kinds)], ["id", "score", "evidence"]
            )

    return rows.mapInArrow(
        vote, f"id {kind}, score double, evidence array<struct<id:string,toxic:int,similarity:double>>"
    ).withColumnRenamed("id", id_col)
