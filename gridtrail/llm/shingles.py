"""Hashes of words and of runs of words, for all texts of an Arrow batch at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
KEPT_POWERS = 1 << 21
LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _count_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    out = np.multiply.accumulate(out)
    out.setflags(write=False)
    return out


@cache
def _first_powers(base: int) -> np.ndarray:
    """Enough for the usual slice of texts; one per Python worker."""
    return _count_powers(base, KEPT_POWERS)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, read-only."""
    return _first_powers(int(base))[:n] if n <= KEPT_POWERS else _count_powers(int(base), n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each begins (with the end at last); null is empty."""
    import pyarrow.compute as pc

    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return data, at - at[0]


@dataclass
class Words:
    """Words of many texts in order: the text's number, first and last byte + 1, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def scan_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = ~SPACE[data]
    start = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    end = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * powers(BASE, len(data)), dtype=np.uint64)])
    hashes = mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(data) + 1)[start])
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashes)


def shingles(group: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` words inside each group as ``(group, hash)``; a shorter group is one run of all its words."""
    n = len(hashes)
    total, length = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for i, weight in enumerate(powers(BASE, size)[:n]):
        same = group[i:] == group[: n - i]
        total[: n - i][same] += mix(hashes[i:][same] + np.uint64(i)) * weight
        length[: n - i] += same
    first = np.diff(group, prepend=-1) != 0
    whole = (length == size) | first
    return group[whole], mix(total[whole])
