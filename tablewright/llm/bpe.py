"""Byte-pair encoding as a streaming transducer.

A word of any length is encoded in constant memory. Whether two tokens merge
can depend on what follows them, but only on so many symbols; that number, the
merge list's sufficient lookahead, is computed from the list. A token that ends
at least so far before the end of what has been read can't change any more, and
is emitted. What remains starts at a token boundary, over which no merge
reaches, so it can be encoded again together with the next symbols.

Decoding turns ids back into text as they arrive; bytes of a character that is
not complete yet wait for the next id.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import regex

from tablewright.llm.tokens import PieceCache, byte_letters, split_words

_NEVER = 1 << 60


class Merges:
    """A merge list over token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ranks: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.merged: list[int] = []
        length: dict[int, int] = {}
        # Symbols after a token that decide whether it stays as it is, by the
        # rules so far: a neighbour it may merge with, and what that depends on.
        need: dict[int, int] = {}
        for left, right in merges:
            a, b, ab = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.ranks[a].setdefault(b, len(self.merged))
            self.merged.append(ab)
            after = need.get(b, 0)
            need[a] = max(need.get(a, 0), length.get(b, 1) + after)
            need[ab] = max(need.get(ab, 0), after)
            length[ab] = length.get(a, 1) + length.get(b, 1)
        self.lookahead = max(need.values(), default=0)
        self.longest = max(length.values(), default=1)

    def apply(self, symbols: list[int]) -> list[int]:
        """The tokens of a whole word: merge the pair of lowest rank, leftmost
        first, until none is left."""
        tokens, after = list(symbols), self.ranks
        ranks = [after[a].get(b, _NEVER) for a, b in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = after[tokens[i - 1]].get(tokens[i], _NEVER)
            if i < len(ranks):
                ranks[i] = after[tokens[i]].get(tokens[i + 1], _NEVER)
        return tokens

    def stream(self, symbols: Iterable[int], lengths: list[int]) -> Iterator[int]:
        """Tokens of a word as its symbols arrive, each once it is stable.
        ``lengths`` has the number of symbols of every token."""
        source, open_symbols = iter(symbols), []
        step = self.lookahead + self.longest
        while True:
            read = list(islice(source, step))
            open_symbols += read
            tokens = self.apply(open_symbols)
            if len(read) < step:
                yield from tokens
                return
            end = 0
            for token in tokens:
                if end + lengths[token] > len(open_symbols) - self.lookahead:
                    break
                end += lengths[token]
                yield token
            del open_symbols[:end]


class Transducer:
    """Encoder and decoder for a tokenizer file of lower-case words: byte-level
    BPE whose words end in a suffix and whose white space is dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(vocabulary, pairs)
        letters = byte_letters()
        self._inner = [vocabulary[c] for c in letters]
        self._last = [vocabulary[c + suffix] for c in letters]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special_ids = special
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.names = [""] * (1 + max(*vocabulary.values(), *special.values()))
        for name, token in (vocabulary | special).items():
            self.names[token] = name
        self._lengths = [len(n.removesuffix(suffix) if suffix else n) for n in self.names]
        self._split = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._byte_of = {c: b for b, c in enumerate(letters)} if (config["decoder"] or {}).get("type") == "ByteLevel" else None
        self._words = PieceCache(self._encode_word)
        self._chunks = PieceCache(lambda chunk: b"".join(map(self._words.__getitem__, self._split.findall(chunk))))

    def _encode_word(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        symbols = (self._inner[b] for b in raw[:-1])
        last = self._last[raw[-1]]
        if len(raw) <= self.merges.lookahead:
            return np.array(self.merges.apply([*symbols, last]), "<u4").tobytes()

        def all_symbols() -> Iterator[int]:
            yield from symbols
            yield last

        return np.fromiter(self.merges.stream(all_symbols(), self._lengths), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._special.split(text or "") if self._special else [text or ""]
        return b"".join(
            self._special_ids[part].to_bytes(4, "little") if k % 2 else self._encode_part(part)
            for k, part in enumerate(parts)
        )

    def _encode_part(self, text: str) -> bytes:
        # Letters are lowered one by one, so a final capital sigma is no exception.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self._chunks.__getitem__, split_words(plain)))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the ids as they arrive. A file without a decoder names its
        tokens, one space between them; a byte-level one spells out bytes, of
        which an invalid sequence gives U+FFFD."""
        if self._byte_of is None:
            gap = ""
            for token in ids:
                yield gap + self.names[token]
                gap = " "
            return
        text = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            yield text.decode(bytes(self._byte_of[c] for c in self.names[token]))
        yield text.decode(b"", True)


_transducers: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """This process's transducer for a tokenizer file."""
    if path not in _transducers:
        _transducers[path] = Transducer(path)
    return _transducers[path]
