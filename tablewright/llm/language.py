"""Languages of multilingual documents, as a mixture per document.

Each language has a table of letter-trigram probabilities. A document's words
are drawn from a mixture of languages; expectation-maximisation estimates the
shares from the words' trigram likelihoods. The set of languages grows in the
order of those shares for as long as the log-likelihood, less half the
logarithm of the word count per further language, keeps rising.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, keep_by_text, text_parts

UNDETERMINED = "und"
_BUCKET_BITS = 18
_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


@dataclass(frozen=True)
class LanguageModel:
    """Languages in name order and, in a row for each, the logarithm of every
    trigram bucket's probability."""

    languages: list[str]
    log_probability: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, the first letter of each word, and the
    number of the text each word is in. Words are runs of letters; the
    trigram of an outer letter includes the word's edge."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.where(codes < len(_LETTER), _LETTER[np.minimum(codes, len(_LETTER) - 1)], True)
    kept = np.where(letter, codes, np.uint32(0))
    at = np.flatnonzero(letter)
    mixed = (
        kept[at - 1] * np.uint32(0x9E3779B1) + kept[at] * np.uint32(0x85EBCA77) + kept[at + 1] * np.uint32(0xC2B2AE3D)
    )
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BUCKET_BITS)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at[starts], side="left")
    return buckets, starts, owner


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    documents_per_language: int = 500,
) -> LanguageModel:
    """Learn the trigram tables from documents whose language is known.

    Of each language, ``documents_per_language`` documents are used, picked by
    the hash of their id; rows without a label or text are passed over. Without
    any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    picked = (
        rows.select("id", "label")
        .withColumn("n", F.row_number().over(order))
        .filter(F.col("n") <= documents_per_language)
        .select("id", F.col("label").alias("picked_label"))
    )
    sample = rows.join(F.broadcast(picked), "id", "left_semi").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in text_parts(batches):
            names, code = np.unique(np.array(labels.to_pylist(), object), return_inverse=True)
            for k, name in enumerate(names):
                buckets, _, _ = _trigrams(["\n".join(t for t, c in zip(texts, code) if c == k)])
                found, n = np.unique(buckets, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(n, pa.int64())],
                    ["label", "bucket", "n"],
                )

    counts = (
        sample.mapInArrow(count, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["label"].unique())
    table = np.zeros((len(languages), 1 << _BUCKET_BITS))
    for k, name in enumerate(languages):
        own = counts[counts["label"] == name]
        table[k, own["bucket"].to_numpy()] = own["n"].to_numpy()
    # Every bucket seen in any language counts as seen a little in each.
    totals = table.sum(axis=1, keepdims=True) + 0.05 * np.count_nonzero(table.any(axis=0))
    return LanguageModel(languages, np.log((table + 0.05) / totals).astype(np.float32))


@dataclass(frozen=True)
class _Words:
    """Word likelihoods, a row per language and a column per word, with the
    first word and the word count of each document."""

    likelihood: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def fit(self, shares: np.ndarray, rounds: int) -> np.ndarray:
        """Language shares (a row per language) after expectation-maximisation
        from the given ones; a share of 0 stays 0."""
        for _ in range(rounds):
            part = self.likelihood * np.repeat(shares, self.count, axis=1)
            part /= part.sum(axis=0)
            shares = np.add.reduceat(part, self.first, axis=1) / self.count
        return shares

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        words = (self.likelihood * np.repeat(shares, self.count, axis=1)).sum(axis=0)
        return np.add.reduceat(np.log(words), self.first)

    def of(self, documents: np.ndarray) -> _Words:
        """The words of some documents, given as a mask."""
        count = self.count[documents]
        first = np.concatenate(([0], np.cumsum(count)[:-1]))
        return _Words(self.likelihood[:, np.repeat(documents, self.count)], first, count)


def mixtures(texts: list[str], model: LanguageModel, rounds: int = 6) -> np.ndarray:
    """Share of each language in each text, 0 for languages not selected. Every
    text has a letter."""
    buckets, starts, owner = _trigrams(texts)
    logs = np.add.reduceat(model.log_probability[:, buckets], starts, axis=1)
    count = np.bincount(owner, minlength=len(texts))
    # The floor keeps a word foreign to one language from underflowing to 0.
    words = _Words(np.exp(np.maximum(logs - logs.max(axis=0), -60)), np.concatenate(([0], np.cumsum(count)[:-1])), count)
    known = len(model.languages)
    full = words.fit(np.full((known, len(texts)), 1 / known, np.float32), rounds)
    rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0, kind="stable")
    best = (rank == 0).astype(np.float32)
    best_score = words.log_likelihood(np.maximum(best, 1e-30, dtype=np.float32))
    growing = np.ones(len(texts), bool)
    for size in range(2, known + 1):
        own = words.of(growing)
        start = np.where(rank[:, growing] < size, np.maximum(full[:, growing], 1e-9), 0).astype(np.float32)
        shares = own.fit(start / start.sum(axis=0), rounds // 2)
        score = own.log_likelihood(np.maximum(shares, 1e-30, dtype=np.float32))
        score -= (size - 1) * 0.5 * np.log(own.count + 1)
        at = np.flatnonzero(growing)
        better = score > best_score[at]
        best[:, at[better]], best_score[at[better]] = shares[:, better], score[better]
        growing[at[~better]] = False
        if not growing.any():
            break
    return best.T


def detect(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, language, score, shares) for every document.

    ``shares`` maps each selected language to its part of the words,
    ``language`` is the largest (ties: the first by name), and ``score`` its
    share after adding one word of every language, so short texts score lower.
    A text that is null or has no letter, and any text under a model without
    languages, gets ``und``, score 0 and no shares. Repeated rows stay.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value.languages
        for ids, texts in text_parts(batches, 1 << 20):
            usable = [i for i, t in enumerate(texts) if names and has_letter(t)]
            language, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            found: list[list] = [[] for _ in texts]
            if usable:
                own = [texts[i] for i in usable]
                shares = mixtures(own, known.value)
                for i, text, row in zip(usable, own, shares):
                    top, words = int(row.argmax()), text.count(" ") + 1
                    language[i] = names[top]
                    score[i] = (row[top] * words + 1) / (words + len(names))
                    found[i] = [(names[k], float(row[k])) for k in np.flatnonzero(row > 0)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(language), pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                ["id", "language", "score", "shares"],
            )

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, language string, score double, shares map<string,double>").withColumnRenamed(
        "id", id_col
    )


def keep_mostly_one(docs: DataFrame, model: LanguageModel, least_share: float, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, of whose words one language has at
    least ``least_share``. Texts that are null or have no letter go; under a
    model without languages nothing does."""
    if not model.languages:
        return docs
    known = docs.sparkSession.sparkContext.broadcast(model)

    def clear(texts: list[str | None]) -> np.ndarray:
        marks = np.array([has_letter(t) for t in texts], bool)
        if marks.any():
            shares = mixtures([t for t, mark in zip(texts, marks) if mark], known.value)
            marks[marks] = shares.max(axis=1) >= least_share
        return marks

    return keep_by_text(docs, text_col, clear, 1 << 20)
