"""Byte-level vocabularies, and encoding texts piece by piece with a cache.

A byte-level tokenizer never joins a space to the word before it, so a text can be cut
before every space that a word follows and the pieces encoded on their own.  Nor does it join
letters to a mark after them, which allows for cuts there too.  Most pieces of a corpus repeat;
each is encoded once and then looked up.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from .shingles import text_bytes

#: By first byte, the UTF-8 forms of white space beyond ASCII; all that begin with 0xC2 count as such.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in range(0x800, 0x3001) if chr(c).isspace()])
ASCII_SPACES = np.array([chr(c).isspace() for c in range(256)]) & (np.arange(256) < 0x80)
ASCII_LETTERS = np.array([chr(c).isalpha() for c in range(256)]) & (np.arange(256) < 0x80)
#: How the vocabulary's tokenizer splits text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_PIECES = 600_000
SLICE_BYTES = 2_000_000
SLICE_ROWS = 50_000


def default_tokenizer() -> str:
    """Path of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(token: str) -> bytes:
    return bytes(map(byte_characters().__getitem__, token))


def read_vocabulary(path: str) -> dict:
    """``vocab`` (token to id), ``merges`` (pairs in order) and ``special`` (text to id) of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {"vocab": content["model"]["vocab"], "merges": merges, "special": special}


class TextEncoder:
    """Encodes whole texts exactly as the tokenizers library does with the same file, several times faster.

    Each merge of the vocabulary makes the token with the next id, so merging by rank gives the same ids.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        content = read_vocabulary(path)
        ranks = {token_bytes(token): i for token, i in content["vocab"].items() if token not in content["special"]}
        self.quick = Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=content["special"])
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # hundreds of thousands of spaces in a row exceed the pattern's stack
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def text_encoder(path: str) -> TextEncoder:
    """One per Python worker."""
    return TextEncoder(path)


def cut_pieces(texts: pa.Array, marks: str = "") -> tuple[pa.Array, np.ndarray]:
    """The pieces of all ``texts`` one after another, and the number of each text's pieces.

    Texts are also cut between an ASCII letter and any of ``marks``, which are ASCII characters other than letters.
    """
    data, offsets = text_bytes(texts)
    after = np.flatnonzero(data[:-1] == 0x20) + 1
    following = data[after]
    spaces = ASCII_SPACES[following] | (following == 0xC2)
    wide = np.flatnonzero((following >= 0xE1) & (following <= 0xE3))
    bytes_of = [data[np.minimum(after[wide] + i, len(data) - 1)].astype(np.int64) for i in range(3)]
    spaces[wide] = np.isin((bytes_of[0] << 16) + (bytes_of[1] << 8) + bytes_of[2], WIDE_SPACES)
    begins = np.zeros(len(data) + 1, bool)
    begins[after[~spaces] - 1] = True
    # A space that ends a text has the next text after it, not a word.
    begins[offsets[1:][np.diff(offsets) > 1] - 1] = False
    if marks:
        is_mark = np.zeros(256, bool)
        is_mark[list(marks.encode())] = True
        at = np.flatnonzero(is_mark[data[1:]])
        begins[at[ASCII_LETTERS[data[at]]] + 1] = True
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(starts, offsets))


class CachedEncoder:
    """Encodes texts through ``encode_pieces``, which maps distinct pieces, cut at ``marks`` too, to their token ids."""

    def __init__(
        self, encode_pieces: Callable[[list[str]], Iterable[Iterable[int]]], max_pieces: int = MAX_PIECES, marks: str = ""
    ):
        self.encode_pieces, self.max_pieces, self.marks = encode_pieces, max_pieces, marks
        self._clear()

    def _clear(self) -> None:
        self.codes: dict = {}
        self.flat, self.used = np.empty(1 << 16, np.int32), 0
        self.starts, self.lengths = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int64)

    def _add(self, pieces: list[str]) -> None:
        encoded = self.encode_pieces(pieces)
        first = len(self.codes)
        lengths = np.fromiter(map(len, encoded), np.int64, len(pieces))
        total = int(lengths.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while first + len(pieces) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.empty_like(self.lengths)])
        self.flat[self.used : self.used + total] = np.fromiter(itertools.chain.from_iterable(encoded), np.int32, total)
        self.starts[first : first + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(pieces)] = lengths
        self.used += total
        self.codes.update(zip(pieces, range(first, first + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all ``texts`` one after another, and the number of each text's tokens; a null text has none."""
        if len(self.codes) > self.max_pieces:
            self._clear()
        pieces, counts = cut_pieces(texts, self.marks)
        distinct = pieces.dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = np.fromiter(map(self.codes.get, keys, itertools.repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            found[missing] = len(self.codes) + np.arange(len(missing))
            self._add([keys[i] for i in missing.tolist()])
        found = found[distinct.indices.to_numpy()]
        lengths = self.lengths[found]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[found] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.diff(np.concatenate([[0], ends])[np.cumsum(counts)], prepend=0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of up to ``SLICE_ROWS`` rows whose ``column`` holds about ``most`` bytes, or one longer row."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // most
    cuts = sorted({0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), *range(0, batch.num_rows, SLICE_ROWS), batch.num_rows})
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
