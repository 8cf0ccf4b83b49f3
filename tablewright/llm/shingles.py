"""Hashes of word windows, for whole batches of texts at once.

A word is a run of characters other than space and the control characters
tab to carriage return. A window of words is hashed as the words joined by
one space, so texts that differ only in white space have equal windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed in one pass, which takes some forty times as much memory.
_CHUNK_BYTES = 1 << 18

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, both modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < size:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for base, name in ((_BASE, "_powers"), (inverse, "_inverses")):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def words_of(text: str | None, fold_case: bool = False) -> list[bytes]:
    """Words of a text as UTF-8, with A-Z in lower case if asked for."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if fold_case else raw).split()


def window_hashes(texts: Iterable[list[bytes]], width: int) -> Iterator[np.ndarray]:
    """For each text, the hash of every window of ``width`` words, in order.

    A text with fewer words has one window of all its words, an empty one has
    none. Several texts share each pass over the bytes; one long text may fill
    a pass by itself.
    """
    chunk: list[list[bytes]] = []
    size = 0
    for words in texts:
        chunk.append(words)
        size += sum(map(len, words)) + len(words)
        if size >= _CHUNK_BYTES:
            yield from _chunk_hashes(chunk, width)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_hashes(chunk, width)


def _chunk_hashes(texts: list[list[bytes]], width: int) -> Iterator[np.ndarray]:
    joined = b" ".join(b" ".join(words) for words in texts if words) + b" "
    raw = np.frombuffer(joined, np.uint8)
    powers, inverses = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    ends = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    first = 0
    for words in texts:
        if not words:
            yield np.empty(0, np.uint64)
            continue
        last = first + len(words)
        span = min(width, len(words))
        begin, end = starts[first : last - span + 1], ends[first + span - 1 : last]
        yield mixed((sums[end] - sums[begin]) * inverses[begin])
        first = last
