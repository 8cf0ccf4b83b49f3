"""Token sequences of equal length in Arrow files.

A file holds batches of fixed-size lists: ``tokens``, and ``mask``, which is
false where the last sequence is padded. All values of a column lie end to end,
so any sequence is a slice of the memory-mapped file, found by its number alone
and read without a copy. A second file beside it, ``.documents``, lists the
documents in order with where each starts. A document lies within one file.

Files are written by the tasks through Arrow's file systems, which cover local
and shared folders, HDFS and object stores. Each attempt of a task writes names
of its own, and a table of the finished attempts' files, committed by Spark,
says which of them count; a lost executor leaves at most files no one reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, text_parts
from tablewright.llm.tokens import encoder
from tablewright.sources.sinks import write_table

_BATCH_SEQUENCES = 256


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class SequenceWriter:
    """Writes documents to one pair of files, holding one batch of sequences."""

    def __init__(self, uri: str, id_type: pa.DataType, dtype: np.dtype, length: int):
        self._length, self._dtype = length, dtype
        self._schema = pa.schema(
            [("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self._documents = pa.schema([("id", id_type), ("start", pa.int64()), ("n", pa.int64())])
        self._stack = ExitStack()
        system, path = _open(uri)
        system.create_dir(path.rsplit("/", 1)[0])
        self._tokens, self._index = (
            self._stack.enter_context(pa.ipc.new_file(self._stack.enter_context(system.open_output_stream(p)), s))
            for p, s in ((path, self._schema), (f"{path}.documents", self._documents))
        )
        self._open_ids = b""
        self.count = 0

    def add(self, ids: pa.Array, documents: list[bytes]) -> None:
        counts = np.array([len(d) for d in documents]) // self._dtype.itemsize
        starts = self.count + np.cumsum(counts) - counts
        self._index.write_batch(pa.record_batch([ids, pa.array(starts), pa.array(counts)], schema=self._documents))
        self.count += int(counts.sum())
        self._open_ids = b"".join([self._open_ids, *documents])
        size = self._length * self._dtype.itemsize * _BATCH_SEQUENCES
        whole = len(self._open_ids) // size * size
        for at in range(0, whole, size):
            self._write(np.frombuffer(self._open_ids, self._dtype, size // self._dtype.itemsize, at))
        self._open_ids = self._open_ids[whole:]

    def _write(self, tokens: np.ndarray) -> None:
        missing = -len(tokens) % self._length
        mask = np.arange(len(tokens) + missing) < len(tokens)
        columns = [np.pad(tokens, (0, missing)), mask]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self._length) for c in columns]
        self._tokens.write_batch(pa.record_batch(lists, schema=self._schema))

    def close(self) -> None:
        if self._open_ids:
            self._write(np.frombuffer(self._open_ids, self._dtype))
        self._stack.close()


class SequenceReader:
    """Random access to the sequences and documents of one pair of files."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        local = isinstance(system, fs.LocalFileSystem)
        opened = [pa.memory_map(p) if local else system.open_input_file(p) for p in (path, f"{path}.documents")]
        self._file, self.documents = (pa.ipc.open_file(f) for f in opened)
        self.length = self._file.schema.field("tokens").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and mask of a sequence; the tokens are a view of the file."""
        batch = self._file.get_batch(number // _BATCH_SEQUENCES)
        tokens, mask = (batch[c][number % _BATCH_SEQUENCES].values for c in ("tokens", "mask"))
        return tokens.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Tokens from a place in the file on, across sequences."""
        per_batch, parts = _BATCH_SEQUENCES * self.length, []
        while count > 0:
            flat = self._file.get_batch(start // per_batch)["tokens"].flatten().to_numpy()
            parts.append(flat[start % per_batch :][:count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
) -> None:
    """Write the documents' tokens, each document closed by ``end_id``, to
    files under ``folder``, in ascending order of the ids over all files.

    A null or empty text is the end id alone. Repeated rows are written each
    time. An empty table gives an empty list of files.
    """
    rows = id_and_text(docs, id_col, text_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        end = np.array([end_id], words.dtype).tobytes()
        writer, uri, part = None, f"{folder}/data/{uuid.uuid4().hex}.arrow", TaskContext.get().partitionId()
        for ids, texts in text_parts(batches):
            writer = writer or SequenceWriter(uri, ids.type, words.dtype, length)
            writer.add(ids, [t + end for t in words.encode(texts)])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "uri": [uri], "n": [writer.count]})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    write_table(ordered.mapInArrow(write, "part long, uri string, n long"), f"{folder}/files")


def read_documents(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """(id, start, tokens) of every document in the files under ``folder``.

    ``start`` counts the tokens of all documents before it; ``tokens`` are
    little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, however many documents there are.
    listed = spark.read.parquet(f"{folder}/files")
    files = listed.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch["uri"].to_pylist(), batch["base"].to_pylist()):
                file = SequenceReader(uri)
                for k in range(file.documents.num_record_batches):
                    found = file.documents.get_batch(k)
                    starts = found["start"].to_numpy()
                    tokens = [file.tokens(s, n).astype("<u4").tobytes() for s, n in zip(starts, found["n"].to_numpy())]
                    yield pa.RecordBatch.from_arrays(
                        [found["id"], pa.array(starts + base), pa.array(tokens, pa.binary())], ["id", "start", "tokens"]
                    )

    # Spark would merge so few rows into one task, but a row stands for a file.
    spread = files.repartition(max(1, listed.count()))
    return spread.mapInArrow(read, f"id {id_type}, start long, tokens binary")
