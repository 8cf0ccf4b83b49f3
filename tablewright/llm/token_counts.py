"""Token counts of documents without their token ids.

A tokenizer cuts text into pre-tokens and never merges across them, so a text
has as many tokens as its pre-tokens together. Most pre-tokens recur. Each block
of documents lists its distinct ones, with how often each document has them.
The lists are sorted by pre-token over the whole corpus, each distinct one is
counted, and the counts are joined with the blocks' frequencies. A pre-token has
one row per block at most, and equal ones stream by in a row, so frequent ones
gather nowhere.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, text_parts
from tablewright.llm.tokens import encoder
from tablewright.session import work_path

BLOCK_BYTES = 16 << 20

# White space as Unicode has it; Python counts 1C to 1F as well.
_SPACE = "[^\\S\x1c-\x1f]"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_SIGN = r"[!-&(-/:-@\[-`{-~]"
_PRE_TOKEN = re.compile(
    f"{_SPACE}+(?={_SPACE}|\\Z)"
    f"| ?{_LETTER}++(?={_SIGN}|{_SPACE}|\\Z)"
    f"| ?{_SIGN}++(?={_LETTER}|{_SPACE}|\\Z)"
    f"| ?[\\S\x1c-\x1f]+|{_SPACE}"
)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit integers, best in runs that rise slowly, in little space."""
    steps = np.diff(numbers.astype("<i4"), prepend=np.int32(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers in ``data``."""
    steps = np.frombuffer(pa.decompress(data, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count).T
    return np.cumsum(np.ascontiguousarray(steps).view("<i4").ravel(), dtype=np.int32)


def pre_tokens(path: str) -> Callable[[str], list[str]]:
    """Cuts a text where a byte-level tokenizer file that keeps a space with the
    word after it always does: before the last white space of a run, between
    words and signs, and around special tokens. A few pieces are two or three of
    its pre-tokens, as in ``don't``. Put together they are the text."""
    special = encoder(path).special
    found = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def cut(text: str) -> list[str]:
        if not found or not found.search(text):
            return _PRE_TOKEN.findall(text)
        parts = found.split(text)
        return [piece for k, part in enumerate(parts) for piece in ([part] if k % 2 else _PRE_TOKEN.findall(part))]

    return cut


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(id, n_bytes, n_tokens) for every document: its size in UTF-8 and its
    tokens as the tokenizers library gives them, without added special tokens,
    truncation or padding.

    A null or empty text has none. Repeated rows stay, and an empty table gives
    none. ``tokenizer_path`` is a byte-level file as :func:`pre_tokens` takes it.
    """
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = pre_tokens(tokenizer_path)
        first = TaskContext.get().partitionId() << 32
        for block, (ids, texts) in enumerate(text_parts(batches, block_bytes), first):
            number: dict[str, int] = {}
            codes, times = [], []
            for text in texts:
                own = [number.setdefault(piece, len(number)) for piece in cut(text or "")]
                found, counts = np.unique(np.array(own, np.int32), return_counts=True)
                codes.append(found)
                times.append(counts.astype(np.int32))
            lists = {
                "ids": ids,
                "n_bytes": pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                "distinct": pa.array(list(map(len, codes)), pa.int32()),
                "pieces": pa.array(list(number), pa.string()),
            }
            one = {"block": block, "codes": packed(np.concatenate(codes)), "times": packed(np.concatenate(times))}
            columns = [pa.array([value]) for value in one.values()]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in lists.values()]
            yield pa.RecordBatch.from_arrays(columns, [*one, *lists])

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in batches:
            distinct = batch["piece"].dictionary_encode()
            sizes = np.array(list(map(len, words.encode(distinct.dictionary.to_pylist()))), np.int64)
            tokens = (sizes // words.dtype.itemsize)[distinct.indices.to_numpy()]
            counted = batch["code"].to_numpy().astype(np.int64) << 32 | tokens
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(counted)], ["block", "counted"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, n_bytes, distinct, counted = (batch[c][k].values for c in ("ids", "n_bytes", "distinct", "counted"))
                tokens = np.empty(len(counted), np.int64)
                tokens[counted.to_numpy() >> 32] = counted.to_numpy() & 0xFFFFFFFF
                ends = np.cumsum(distinct.to_numpy(), dtype=np.int64)
                codes, times = (unpacked(batch[c][k].as_py(), int(ends[-1])) for c in ("codes", "times"))
                sums = np.append(0, np.cumsum(tokens[codes] * times))
                totals = sums[ends] - sums[ends - distinct.to_numpy()]
                yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(totals)], ["id", "n_bytes", "n_tokens"])

    # Written once, as it is read twice.
    folder = work_path(docs.sparkSession, "token_counts", uuid.uuid4().hex)
    rows.mapInArrow(
        frequencies,
        f"block long, codes binary, times binary, ids array<{kind}>, n_bytes array<long>, distinct array<int>, "
        "pieces array<string>",
    ).write.parquet(folder, compression="zstd")
    blocks = docs.sparkSession.read.parquet(folder)
    counted = (
        blocks.select("block", F.posexplode("pieces").alias("code", "piece"))
        .repartition("piece")
        .sortWithinPartitions("piece")
        # The number of a pre-token in its block, and below it its tokens.
        .mapInArrow(tokens_of, "block long, counted long")
        .groupBy("block")
        .agg(F.collect_list("counted").alias("counted"))
    )
    # A block of empty texts lists no pre-tokens.
    return (
        blocks.drop("pieces")
        .join(counted, "block", "left")
        .withColumn("counted", F.coalesce("counted", F.array().cast("array<long>")))
        .mapInArrow(add_up, f"id {kind}, n_bytes long, n_tokens long")
        .withColumnRenamed("id", id_col)
    )
