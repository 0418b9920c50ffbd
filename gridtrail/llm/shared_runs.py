"""Runs of words that two or more documents share word for word, and passages made of them.

Every window of ``size`` words that stands in two documents is found, wherever lines and sentences
end.  A window's key is the smallest hash of the runs of eight words in it.  Windows beside each
other mostly have the same key, so a few keys stand for a whole text, and only the windows whose
key occurs in another document are listed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import slices
from .shared_keys import shared_keys
from .shingles import BASE, BASE_INVERSE, Words, mix, powers, scan_words, text_bytes
from .storage import stored

KEY_WORDS = 8
#: A stretch of a text: first word, number of words, and in characters the end of the word before,
#: its own start and end, and the start of the word after.
PLACE = ["at", "words", "before", "start", "end", "after"]


def run_hashes(hashes: np.ndarray, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """A hash of the ``count`` words from each word of ``first`` on."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(BASE, len(hashes)), dtype=np.uint64)])
    return mix((sums[first + count] - sums[first]) * powers(BASE_INVERSE, len(hashes) + 1)[first])


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each one on."""
    n, width = max(len(values) + 1 - size, 0), 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:n], values[size - width :][:n])


def places(texts: pa.Array, words: Words, first: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    """The columns of ``PLACE`` for the stretches of ``count`` words from word ``first`` on."""
    data, offsets = text_bytes(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text, last = words.text[first], first + count - 1
    base = chars[offsets[text]]
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, max(len(words.text) - 1, 0))
    ends = [words.end[before], words.start[first], words.end[last], words.start[after]]
    numbers = [first - np.searchsorted(words.text, text), count, *(chars[x] - base for x in ends)]
    return [pa.array(x.astype(np.int32)) for x in numbers]


@dataclass
class Windows:
    """The windows of many texts: first word and key of each, and the stretches of windows with one key."""

    words: Words
    first: np.ndarray
    key: np.ndarray
    # For every stretch: number of its first window, first word, and number of words.
    window: np.ndarray
    begin: np.ndarray
    count: np.ndarray


def scan_windows(texts: pa.Array, size: int) -> Windows:
    words = scan_words(texts)
    runs = run_hashes(words.hash, np.arange(max(len(words.hash) + 1 - KEY_WORDS, 0)), KEY_WORDS)
    keys = lowest(runs, size - KEY_WORDS + 1)
    first = np.flatnonzero(words.text[: len(keys)] == words.text[size - 1 :])
    keys = keys[first].view(np.int64)
    new = np.diff(words.text[first], prepend=-1) != 0
    new[1:] |= keys[1:] != keys[:-1]
    window = np.flatnonzero(new)
    return Windows(words, first, keys, window, first[window], np.diff(window, append=len(first)) + size - 1)


def shared_windows(docs: DataFrame, size: int) -> DataFrame:
    """The windows that two or more documents share: ``doc_id``, ``PLACE``, ``first_doc_id, removed``.

    Windows beside each other with one key form a stretch.  A stretch that two documents have is
    listed as a whole.  Where stretches with one key differ, their single windows are listed too,
    once for each different stretch.  The first of equal stretches stays, and so do those of its
    own document that overlap it.
    """

    def keys_of(part: pa.RecordBatch) -> list[np.ndarray]:
        w = scan_windows(part.column("text"), size)
        ids = part.column("doc_id").to_numpy()[w.words.text[w.begin]]
        return [w.key[w.window], ids, run_hashes(w.words.hash, w.begin, w.count).view(np.int64)]

    def stretches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = scan_windows(part.column("text"), size)
                runs = run_hashes(w.words.hash, w.begin, w.count).view(np.int64)
                whole, mixed = (np.isin(runs, part.column(name).flatten().to_numpy()) for name in ("whole", "mixed"))
                single = w.first[np.repeat(mixed, w.count - size + 1)]
                first = np.concatenate([w.begin[whole], single])
                count = np.concatenate([w.count[whole], np.full(len(single), size)])
                ids = part.column("doc_id").take(pa.array(w.words.text[first]))
                runs = pa.array(run_hashes(w.words.hash, first, count).view(np.int64))
                columns = places(part.column("text"), w.words, first, count)
                yield pa.RecordBatch.from_arrays([ids, runs, *columns], ["doc_id", "run", *PLACE])

    keys = stored(shared_keys(docs, keys_of, ["key", "doc_id", "run"]), "shared-keys")
    runs = keys.groupBy("key", "run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    several = runs.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("differ"))
    runs = runs.join(several, "key").select("run", "low", (F.col("low") < F.col("high")).alias("again"), "differ")
    pick = lambda rule: F.collect_set(F.when(F.expr(rule), F.col("run")))
    shared = keys.select("doc_id", "run").join(runs, "run").groupBy("doc_id").agg(
        pick("again").alias("whole"), pick("differ AND doc_id = low").alias("mixed")
    )
    texts = docs.join(shared.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "whole", "mixed")
    schema = "doc_id long, run long, " + ", ".join(f"{name} int" for name in PLACE)
    stretches = stored(texts.mapInArrow(stretches_of, schema), "stretches")
    runs = stretches.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_doc_id"))
    found = stretches.join(runs.where("first.doc_id < last_doc_id").select("run", "first"), "run")
    removed = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + F.col("words"))
    return found.select("doc_id", *PLACE, F.col("first.doc_id").alias("first_doc_id"), removed.alias("removed"))


def _join_stretches(doc: np.ndarray, s: dict[str, np.ndarray], least_words: int) -> dict[str, np.ndarray]:
    """Passages from the stretches ``s`` of the documents numbered ``doc``."""
    begin = (doc.astype(np.int64) << 32) + s["at"]
    points, at = np.unique(np.concatenate([begin, begin + s["words"]]), return_inverse=True)
    a, b = at[: len(doc)], at[len(doc) :]
    start, end = np.zeros((2, len(points)), np.int64)
    start[b], end[a] = s["after"], s["before"]
    start[a], end[b] = s["start"], s["end"]

    def covered(rows: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(a[rows], minlength=len(points)) - np.bincount(b[rows], minlength=len(points))) > 0

    whole, long, removed = covered(np.full(len(doc), True)), covered(~s["short"]), covered(s["removed"] & ~s["short"])
    # Short stretches count between long ones only, and share the fate of the one before.
    run = np.cumsum(whole & ~np.concatenate([[False], whole[:-1]]))
    inner = np.flatnonzero(long)
    low, high = np.full((2, run[-1] + 1), -1)
    low[run[inner[::-1]]], high[run[inner]] = inner[::-1], inner
    index = np.arange(len(points))
    inside = whole & (low[run] >= 0) & (index >= low[run]) & (index <= high[run])
    inside &= points[np.minimum(high[run] + 1, len(points) - 1)] - points[low[run]] >= least_words
    removed = removed[np.maximum.accumulate(np.where(long, index, 0))]
    fate = np.where(inside, 2 * run + removed, -1)
    new = np.diff(fate, prepend=-1) != 0
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:], True)) + 1
    number = np.cumsum(new & inside) - 1
    owner = points[first] >> 32
    source = np.where(removed[first], np.iinfo(np.int64).max, -1)
    rows = np.flatnonzero(s["removed"] & ~s["short"] & inside[a])
    np.minimum.at(source, number[a[rows]], s["first_doc_id"][rows])
    words = points[last] - points[first]
    return {"doc": owner, "start": start[first], "end": end[last], "words": words, "first_doc_id": source, "removed": removed[first]}


def join_stretches(stretches: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, start, end, words, first_doc_id, removed`` of the passages that overlapping and adjoining stretches form.

    ``stretches`` has ``doc_id``, ``PLACE``, ``first_doc_id, removed, short``.  Passages of under
    ``least_words`` words are left out; the others are split where ``removed`` changes.
    """
    names = [*PLACE, "first_doc_id", "removed", "short"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("stretches")
            if not batch.num_rows:
                continue
            flat = lists.flatten()
            s = {name: flat.field(i).to_numpy(zero_copy_only=False) for i, name in enumerate(names)}
            p = _join_stretches(lists.value_parent_indices().to_numpy(), s, least_words)
            ids = batch.column("doc_id").to_numpy()[p["doc"]]
            source = np.where(p["removed"], p["first_doc_id"], ids)
            numbers = [pa.array(p[name].astype(np.int32)) for name in ("start", "end")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *numbers, pa.array(p["words"]), pa.array(source), pa.array(p["removed"])],
                ["doc_id", "start", "end", "words", "first_doc_id", "removed"],
            )

    each = stretches.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("stretches"))
    return each.mapInArrow(run, "doc_id long, start int, end int, words long, first_doc_id long, removed boolean")
