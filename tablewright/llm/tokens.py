"""Token ids of whole texts from a tokenizer file.

The merging is done by tiktoken's encoder, which gets the file's vocabulary and
takes a text, or many at once, in a single call; that is several times faster
than the tokenizers library. Texts that hold a special token go to the library.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# Python counts the control characters 1C to 1F as white space, Unicode doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = "[^\\S\x1c-\x1f]"
_WORD = re.compile(f"(?:(?!{_SPACE}).)+", re.DOTALL)
MAX_PIECES = 300_000

#: How byte-level vocabularies of this kind split text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def split_words(text: str) -> list[str]:
    """Runs of characters without Unicode white space."""
    return _WORD.findall(text) if _SEPARATORS.search(text) else text.split()


class PieceCache(dict):
    """Ids by piece, in two generations: when the newer is full it becomes the
    older, whose pieces return as they are used again. Memory stays bounded and
    frequent pieces stay known."""

    def __init__(self, encode, limit: int = MAX_PIECES):
        self._encode = encode
        self._limit = limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(piece) <= 64:
            self.add(piece, ids)
        return ids

    def add(self, piece: str, ids: bytes) -> None:
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[piece] = ids


class SpacedWords:
    """Byte-level BPE that keeps a space with the word after it and splits text
    by ``SPLIT``."""

    def __init__(self, vocabulary: dict[str, int]):
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte[c] for c in name): i for name, i in vocabulary.items() if set(name) <= byte.keys()}
        self._words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._words.encode_ordinary(text), np.uint32) for text in texts]


class SuffixedWords:
    """BPE over lower-case words whose last token carries a suffix; white space
    is dropped.

    Lower-case text has no capital letters, so ``E`` can mark where a word ends
    and ``Z`` where a text ends, and many texts are encoded in one call. Merging
    a word's last byte with its mark comes before all other merges.
    """

    _SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)

    def __init__(self, vocabulary: dict[str, int], merges: list[str], suffix: str):
        byte = {letter: b for b, letter in enumerate(byte_letters())}

        def marked(name: str) -> bytes:
            return bytes(byte[c] for c in name.removesuffix(suffix)) + b"E" * name.endswith(suffix)

        single = [bytes([b]) for b in range(256)]
        pieces = dict.fromkeys([*single, *(b + b"E" for b in single), *map(marked, merges)])
        ids = {marked(name): i for name, i in vocabulary.items() if set(name.removesuffix(suffix)) <= byte.keys()}
        self._ids = np.array([ids.get(piece, 0) for piece in pieces], np.uint32)
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._words = tiktoken.Encoding("words", pat_str="[^EZ]+E|Z", mergeable_ranks=ranks, special_tokens={})
        # The library itself says what kind a character is, once per character.
        self._kinds = np.full(0x110000, self._UNKNOWN, np.uint8)
        self._kinds[ord("Z")] = self._SPACE
        self._tests = [Split(Regex(kind), "isolated") for kind in (r"\s", r"\p{L}", r"\p{N}")]

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        kinds = self._kinds[codes]
        if (kinds == self._UNKNOWN).any():
            for code in np.unique(codes[kinds == self._UNKNOWN]):
                apart = [len(test.pre_tokenize_str(f"\0{chr(code)}\0")) == 3 for test in self._tests]
                self._kinds[code] = apart.index(True) if any(apart) else self._OTHER
            kinds = self._kinds[codes]
        return kinds

    def _word_ends(self, codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Whether each character is the last of a word: of a run of letters, of
        other signs, a number, or one of 's 't 're 've 'm 'll 'd."""
        ends = (kinds != np.append(kinds[1:], self._SPACE)) | (kinds == self._NUMBER)
        ends &= kinds != self._SPACE
        quotes = np.flatnonzero(codes == ord("'"))
        quotes = quotes[(quotes == 0) | (kinds[quotes - 1] != self._OTHER)]
        # The texts' end marks stand behind the last quote.
        after, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
        short = np.isin(after, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for pair in ("re", "ve", "ll"):
            long |= (after == ord(pair[0])) & (second == ord(pair[1]))
        ends[quotes[short | long]] = False
        ends[quotes[short] + 1] = True
        ends[quotes[long] + 2] = True
        return ends

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Letters are lowered one by one, so a final capital sigma is no exception.
        plain = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in texts]
        codes = np.frombuffer("".join(text + "Z" for text in plain).encode("utf-32-le"), "<u4")
        kinds = self._kinds_of(codes)
        ends = self._word_ends(codes, kinds)
        kept = (kinds != self._SPACE) | (codes == ord("Z"))
        after = np.cumsum(kept.astype(np.uint8) + ends, dtype=np.int64)
        marked = np.full(after[-1], ord("E"), "<u4")
        marked[(after - ends)[kept] - 1] = codes[kept]
        ranks = np.array(self._words.encode_ordinary(marked.tobytes().decode("utf-32-le")), np.int64)
        stops = np.flatnonzero(ranks == ord("Z"))
        ids = self._ids[ranks]
        return [ids[a:b] for a, b in zip([0, *(stops[:-1] + 1)], stops)]


class TextEncoder:
    """Ids as the tokenizers library gives them without special tokens added,
    truncation or padding.

    Serves byte-level BPE files of two kinds: :class:`SpacedWords`, whose merges
    are ranked by id, and :class:`SuffixedWords`. ``dtype`` is the smallest
    unsigned type that holds every id.
    """

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        #: Strings that stand for a token of their own wherever a text has them.
        self.special = [token["content"] for token in config["added_tokens"]]
        largest = max(*model["vocab"].values(), *(token["id"] for token in config["added_tokens"]))
        self.dtype = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self._special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        vocabulary = {name: i for name, i in model["vocab"].items() if name not in self.special}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        suffix = model["end_of_word_suffix"]
        self._plain = SuffixedWords(vocabulary, merges, suffix) if suffix else SpacedWords(vocabulary)

    @cached_property
    def _library(self) -> Tokenizer:
        library = Tokenizer.from_file(self._path)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, packed as ``dtype``; none for null."""
        special = [bool(t and self._special.search(t)) for t in texts]
        plain = [t for t, s in zip(texts, special) if t and not s]
        found = iter(self._plain.encode(plain) if plain else [])
        ids = [
            self._library.encode(t, add_special_tokens=False).ids if s else next(found) if t else []
            for t, s in zip(texts, special)
        ]
        return [np.asarray(i, self.dtype).tobytes() for i in ids]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
