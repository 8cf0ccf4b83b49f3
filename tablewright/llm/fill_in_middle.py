"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in two places between its units, a unit being a word with the
white space before it. The three parts are written in another order, each after
its mark. A text's UTF-8 bytes are divided into fixed blocks, and a Fenwick tree
over the blocks counts the units that end and the characters that start in each.
Descending the tree finds the block of a cut in a logarithmic number of steps;
only that block is searched for the place itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import text_parts

BLOCK_BYTES = 4096

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Every byte of a character but its first is between 80 and BF.
_STARTS = np.arange(256) >> 6 != 2


class TextBlocks:
    """Places in a text, found by the number of units before them."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        self._size = block_bytes
        self._raw = np.frombuffer(text, np.uint8)
        space = _SPACE[self._raw]
        # White space after the last word is a unit of its own.
        self._ends = np.append(~space[:-1] & space[1:], True)[: len(text)]
        blocks = np.arange(0, len(text), block_bytes)
        counts = [np.add.reduceat(x, blocks, dtype=np.int64) for x in (self._ends, _STARTS[self._raw])] if text else [[], []]
        self.units, self.characters = int(sum(counts[0])), int(sum(counts[1]))
        # Node k counts the blocks from k - (k & -k) up to k.
        self._tree = [[0, 0], *([int(u), int(c)] for u, c in zip(*counts))]
        for k in range(1, len(self._tree)):
            above = k + (k & -k)
            if above < len(self._tree):
                self._tree[above][0] += self._tree[k][0]
                self._tree[above][1] += self._tree[k][1]

    def after(self, units: int) -> tuple[int, int]:
        """(bytes, characters) of the text's first ``units`` units."""
        if not units:
            return 0, 0
        block, left, characters = 0, units, 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self._tree) and self._tree[block + step][0] < left:
                block += step
                left -= self._tree[block][0]
                characters += self._tree[block][1]
        start = block * self._size
        end = start + int(np.flatnonzero(self._ends[start : start + self._size])[left - 1]) + 1
        # A cut lies between whole characters, so none is split.
        return end, characters + int(np.count_nonzero(_STARTS[self._raw[start:end]]))


def _draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """(id, units, form, prefix_chars, middle_chars, text) for every document.

    About ``percent`` of the documents are rearranged, of these
    ``suffix_first_percent`` in form ``spm`` (suffix, prefix, middle) and the
    others in ``psm``. The rest, empty texts and texts that hold a mark already
    stay as they are, in form ``plain`` with null lengths. The choice and the two
    cuts follow from the id and ``seed``, so a rerun gives the same documents.
    A null text counts as empty, and a null id as the text ``null``. Repeated
    rows stay; an empty table gives none.
    """
    first, second, chance, order = _draws(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(mark)) for mark in MARKS])
    form = (
        F.when((text == "") | marked | (chance % 100 >= percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), first.alias("first"), second.alias("second"), form.alias("form")).alias("row"),
        text.cast("binary").alias("text"),
    )
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in MARKS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_parts(batches):
            ids, firsts, seconds, forms = rows.flatten()
            units, lengths, written = [], [], []
            for text, a, b, form in zip(texts, firsts.to_pylist(), seconds.to_pylist(), forms.to_pylist()):
                blocks = TextBlocks(text)
                units.append(blocks.units)
                if form == "plain":
                    lengths.append((None, None))
                    written.append(text)
                    continue
                cuts = sorted((a % (blocks.units + 1), b % (blocks.units + 1)))
                (start, before), (end, through) = map(blocks.after, cuts)
                lengths.append((before, through - before))
                prefix, suffix = prefix_mark + text[:start], suffix_mark + text[end:]
                outer = (suffix, prefix) if form == "spm" else (prefix, suffix)
                written.append(b"".join([*outer, middle_mark, text[start:end]]))
            columns = [pa.array(c, pa.int64()) for c in (units, *zip(*lengths))]
            yield pa.RecordBatch.from_arrays(
                [ids, columns[0], forms, *columns[1:], pa.array(written, pa.binary()).cast(pa.string())],
                ["id", "units", "form", "prefix_chars", "middle_chars", "text"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    cut_rows = rows.mapInArrow(
        cut, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, text string"
    )
    return cut_rows.withColumnRenamed("id", id_col)


def restored(text: Column, form: Column) -> Column:
    """The original text of a rearranged one: its parts hold no mark, so the
    marks tell them apart."""
    parts = F.split(text, "|".join(f"\\Q{mark}\\E" for mark in MARKS))
    part = lambda k: F.get(parts, F.lit(k))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(text)
    )
