"""Quality rules for documents, run as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes
only the time taken. Their costs and the documents they reject are measured on
a bounded sample; the rule that rejects most per second, among the documents
left by those before it, comes next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, keep_by_text, text_parts
from tablewright.llm.shingles import window_hashes, words_of

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Document:
    """A text with the counts that every report needs, whatever the rules."""

    text: str
    words: list[bytes]
    word_chars: int
    symbols: int
    repeated_lines: int
    repeated_words: int


Rule = tuple[str, Callable[[Document], bool]]


def _stutters(doc: Document) -> bool:
    return 5 * sum(map(bytes.__eq__, doc.words, doc.words[1:])) > len(doc.words)


RULES: tuple[Rule, ...] = (
    ("symbols", lambda d: 10 * d.symbols > 3 * len(d.words)),
    ("exclaims", lambda d: 10 * d.text.count("!!") > 3 * len(d.words)),
    ("shouts", lambda d: 2 * sum(map(bytes.isupper, d.words)) > len(d.words)),
    ("stutters", _stutters),
    ("repeated_lines", lambda d: 2 * d.repeated_lines > d.text.count("\n") + 1),
)


def too_short_or_repetitive(doc: Document) -> bool:
    """Under 20 words, or over 30% of the words in repeated windows."""
    return len(doc.words) < 20 or 100 * doc.repeated_words > 30 * len(doc.words)


def documents(texts: Sequence[str | None]) -> Iterator[Document]:
    """The counts of each text; a null text has no words."""
    words = [words_of(t) for t in texts]
    for text, own, hashes in zip(texts, words, window_hashes(iter(words), REPEAT_WINDOW)):
        raw = (text or "").encode("utf-8", "surrogatepass")
        lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
        yield Document(
            text=text or "",
            words=own,
            word_chars=len(text or "") - (len(raw) - len(raw.translate(None, _SPACES))),
            symbols=len(raw) - len(raw.translate(None, _SYMBOLS)),
            repeated_lines=len(lines) - len(set(lines)),
            repeated_words=_words_in_repeats(hashes, len(own)),
        )


def _words_in_repeats(hashes: np.ndarray, words: int) -> int:
    """Words inside a full window that occurs at least twice in the text."""
    if words <= REPEAT_WINDOW:
        return 0
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(words + 1, np.int64)
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1]) > 0))


def rule_order(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = 400,
) -> list[int]:
    """Positions of the rules in the order to run them, measured on the
    ``sample_documents`` documents that come first by the hash of their id.
    An empty table gives the order in which the rules are listed."""
    rows = id_and_text(docs, id_col, text_col)
    first = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_documents)
    sample = rows.join(F.broadcast(first), "id", "left_semi")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_parts(batches):
            rejected, seconds = [], np.zeros(len(rules))
            for doc in documents(texts):
                mask = 0
                for k, (_, rejects) in enumerate(rules):
                    began = time.perf_counter()
                    mask |= bool(rejects(doc)) << k
                    seconds[k] += time.perf_counter() - began
                rejected.append(mask)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rejected]), pa.array([seconds.tolist()])], ["rejected", "seconds"]
            )

    measured = sample.mapInArrow(measure, "rejected array<long>, seconds array<double>").collect()
    masks = np.array([m for row in measured for m in row["rejected"]], np.int64)
    costs = np.sum([row["seconds"] for row in measured], axis=0) if measured else np.ones(len(rules))
    order: list[int] = []
    while len(order) < len(rules):
        rest = [k for k in range(len(rules)) if k not in order]
        gain = {k: np.count_nonzero(masks >> k & 1) / max(costs[k], 1e-9) for k in rest}
        order.append(max(rest, key=lambda k: (gain[k], -costs[k] if measured else -k)))
        masks = masks[(masks >> order[-1] & 1) == 0]
    return order


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = 400,
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, rejected_by) for every document.

    ``base_failed`` is the floor that no rule list replaces; ``rejected_by``
    names the first rule of the cascade that rejects a document past it, and
    is null for kept documents and for those below the floor. A null or empty
    text has no words and fails the floor. Repeated rows stay.
    """
    order = rule_order(docs, rules, id_col, text_col, sample_documents)
    cascade = [rules[k] for k in order]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_parts(batches):
            counts, failed, by = [], [], []
            for doc in documents(texts):
                counts.append((len(doc.words), doc.word_chars, doc.symbols, doc.repeated_lines, doc.repeated_words))
                failed.append(too_short_or_repetitive(doc))
                by.append(None if failed[-1] else next((name for name, rejects in cascade if rejects(doc)), None))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays(
                [ids, *columns, pa.array(failed, pa.bool_()), pa.array(by, pa.string())],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by"],
            )

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        apply,
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, rejected_by string",
    ).withColumnRenamed("id", id_col)


def keep_good(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = 400,
) -> DataFrame:
    """The documents that :func:`judge` finds neither below the floor nor
    rejected by a rule, with all their columns."""
    order = rule_order(docs, rules, id_col, text_col, sample_documents)
    cascade = [rules[k][1] for k in order]

    def good(texts: list[str | None]) -> list[bool]:
        return [not too_short_or_repetitive(d) and not any(rejects(d) for rejects in cascade) for d in documents(texts)]

    return keep_by_text(docs, text_col, good)
