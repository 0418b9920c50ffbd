"""Passages that repeat across documents: similar paragraphs by MinHash, and equal runs of words.

A paragraph is a line, or a part of a long line.  Lines are cut before sentences whose opening
has a smaller hash than those of the sentences beside it, so a line is cut alike wherever it
stands.  Paragraphs that agree in one band of their MinHash signature are compared by the exact
Jaccard similarity of their word runs, and similar ones are clustered by connected components.
In each cluster the first paragraph stays; the others are marked for removal.  Paragraphs of a few
words are compared as a whole and count between others only.

Text that is shared word for word needn't begin or end with a paragraph: it is found as runs of
words, which may start inside a line and go on over many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import similar_classes
from .pieces import slices
from .shared_keys import shared_keys
from .shared_runs import PLACE, join_stretches, places, shared_windows
from .shingles import BASE, mix, powers, scan_words, shingles, text_bytes
from .storage import stored, temporary_tables

SHINGLE = 5
LEAST_WORDS = 8


def tune_bands(similarity: float, recall: float = 0.9999, most_bands: int = 10) -> tuple[int, int]:
    """``(bands, rows)``: the most rows (at least one) for which ``most_bands`` let pairs at ``similarity`` meet with probability ``recall``.

    Every further row makes unlike paragraphs meet far more seldom, and there are many more of those
    than of similar ones.  Every band is a row to shuffle for each paragraph, which bounds their number.
    """
    need = lambda rows: int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
    rows = 1
    while need(rows + 1) <= most_bands:
        rows += 1
    return need(rows), rows


class Paragraphs:
    """The paragraphs of many texts: first word, number of words, and shingles.  None depends on other lines."""

    def __init__(self, texts: pa.Array, shingle: int):
        data, _ = text_bytes(texts)
        self.words = words = scan_words(texts)
        n = len(words.hash)
        line = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.start]
        new_line = (np.diff(words.text, prepend=-1) != 0) | (np.diff(line, prepend=-1) != 0)
        # One mark ends a sentence; a row of marks after a word is noise.
        marks = [np.isin(data[np.maximum(words.end - i, 0)], list(b".!?")) if n else np.empty(0, bool) for i in (1, 2)]
        closed = marks[0] & ~(marks[1] & (words.end - words.start > 1))
        opening = np.flatnonzero(new_line | np.concatenate([[False], closed[:-1]])[:n])
        follows = np.append(~new_line[1:], False)[:n]
        rank = mix(words.hash[opening] + (words.hash[opening + follows[opening]] << np.uint64(1)))
        # The first sentence of a line begins a paragraph anyway, and the last has none after it.
        ends_line = np.append(new_line[opening[1:]], True)[: len(opening)]
        low = (rank < np.roll(rank, 1)) & (ends_line | (rank < np.roll(rank, -1)))
        self.at = opening[low | new_line[opening]]
        self.count = np.diff(self.at, append=n)
        self.owner, self.shingles = shingles(np.repeat(np.arange(len(self.at)), self.count), words.hash, shingle)
        self.first = np.searchsorted(self.owner, np.arange(len(self.at)))

    def prints(self) -> np.ndarray:
        """A hash of each paragraph's words."""
        at = np.arange(len(self.owner)) - self.first[self.owner] if len(self.owner) else self.owner
        scrambled = mix(self.shingles + at.astype(np.uint64))
        return np.add.reduceat(scrambled, self.first).view(np.int64) if len(self.first) else np.empty(0, np.int64)

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        keys = np.zeros((len(self.first), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
        # Shingles are scrambled already; multiplied by an odd number, they come in another order.
        for i, factor in enumerate(powers(BASE, bands * rows) if len(self.first) else []):
            keys[:, i // rows] = mix(keys[:, i // rows] ^ np.minimum.reduceat(self.shingles * factor, self.first))
        return keys.view(np.int64)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def split_paragraphs(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print`` and ``PLACE`` of every paragraph; ``print`` is a hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                p = Paragraphs(part.column("text"), shingle)
                ids = part.column("doc_id").take(pa.array(p.words.text[p.at]))
                columns = [ids, pa.array(p.prints()), *places(part.column("text"), p.words, p.at, p.count)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", *PLACE])

    return docs.mapInArrow(run, "doc_id long, print long, " + ", ".join(f"{name} int" for name in PLACE))


def banded_paragraphs(docs: DataFrame, bands: int, rows: int, shingle: int = SHINGLE) -> DataFrame:
    """``key, doc_id, size`` for each band that different paragraphs share, with the print as ``doc_id`` and the words as ``size``.

    Paragraphs of under ``LEAST_WORDS`` words aren't compared with similar ones and have no keys.
    """

    def scan(part: pa.RecordBatch) -> list[np.ndarray]:
        p = Paragraphs(part.column("text"), shingle)
        prints, first = np.unique(p.prints(), return_index=True)
        long = p.count[first] >= LEAST_WORDS
        prints, first = prints[long], first[long]
        return [p.band_keys(bands, rows)[first].ravel(), np.repeat(prints, bands), np.repeat(p.count[first], bands)]

    return shared_keys(docs.select("text"), scan, ["key", "doc_id", "size"]).distinct()


def _bags(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bag`` for the paragraphs whose print is in the document's ``prints``, with the print as ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                p = Paragraphs(part.column("text"), shingle)
                prints = p.prints()
                # Which document of the slice holds a print doesn't matter: equal prints have equal bags.
                asked, first = np.unique(prints, return_index=True)
                first = np.sort(first[np.isin(asked, part.column("prints").flatten().to_numpy())])
                sizes = np.diff(p.first, append=len(p.owner))[first]
                ends = np.cumsum(sizes)
                at = np.arange(sizes.sum()) + np.repeat(p.first[first] - ends + sizes, sizes)
                bags = _lists(np.concatenate([[0], ends]), p.shingles[at].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(prints[first]), bags], ["doc_id", "bag"])

    return docs.mapInArrow(run, "doc_id long, bag array<long>").withColumn("bag", F.array_distinct("bag"))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least_words: int = 25) -> DataFrame:
    """The passages that two or more documents share: ``doc_id, start, end, words, first_doc_id, removed``.

    ``start`` and ``end`` count characters.  Shared runs and paragraphs that overlap or adjoin form
    one passage; passages under ``least_words`` words aren't reported, and the others are split
    where only a part is to be removed.  ``first_doc_id`` is the smallest document that has some of
    the passage, which stays there.  Null and empty texts have no passages, rows without a
    ``doc_id`` are left out, and rows that repeat a ``doc_id`` count as one document.
    """
    bands, rows = tune_bands(similarity)
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(split_paragraphs(known), "paragraphs")

    long = every.where(F.col("words") >= LEAST_WORDS)

    def bags_of(prints: DataFrame) -> DataFrame:
        wanted = long.join(prints.withColumnRenamed("doc_id", "print"), "print", "left_semi")
        # One document of each print gives its bag; a document holds no more prints than paragraphs.
        ids = wanted.groupBy("print").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("print").alias("prints"))
        texts = known.join(ids.hint("shuffle_hash"), "doc_id").select("text", "prints")
        return _bags(texts, SHINGLE).dropDuplicates(["doc_id"])

    with temporary_tables(docs.sparkSession):
        placed = stored(banded_paragraphs(known, bands, rows), "buckets")
        classes = similar_classes(placed, bags_of, similarity).select(F.col("id").alias("print"), "component")
        classes = stored(classes, "paragraph-classes", keep=True)
    prints = every.groupBy("print").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_doc_id")
    ).join(classes, "print", "left").withColumn("cluster", F.coalesce("component", "print"))
    clusters = prints.groupBy("cluster").agg(F.min("first").alias("first"), F.max("last_doc_id").alias("last_doc_id"))
    clusters = clusters.where("first.doc_id < last_doc_id").select("cluster", "first")
    repeated = prints.select("print", "cluster").join(clusters, "cluster").select("print", "first")
    found = every.join(repeated, "print").select(
        "doc_id", *PLACE, F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "start") != F.col("first")).alias("removed"), (F.col("words") < LEAST_WORDS).alias("short"),
    )
    return join_stretches(found.union(shared_windows(known, least_words).withColumn("short", F.lit(False))), least_words)
