"""Documents packed into training sequences of one length, with next to no padding.

Only the number of documents of each length matters for a good packing, so it is worked out on
that histogram, which has one entry per length however large the corpus is.  Lengths are placed
longest first, always in the sequences with the most room; equal sequences are filled together as
one pattern with a count.  The room of all sequences equals the tokens there are, so that a
document is cut only when no sequence can take it whole.  Every document then finds its place by
its rank among the documents of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pieces import default_tokenizer, slices, text_encoder
from .storage import stored

#: Bits of a ``Placement`` key that hold the rank.
RANK_BITS = 40
ENCODED = "doc_id long, tokens binary, doc_tokens long, task int, whole long, whole_rank long, rest int, rest_rank long"
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where documents of each length go: ``(of, start, rank, taken, sequence, offset)``.

    ``counts`` has the number of documents by length, up to ``length``.  From ``rank`` on, documents
    of length ``of`` put the ``taken`` tokens that begin at ``start`` into one sequence each, from
    ``sequence`` on, at ``offset``.  Sequences hold ``length`` tokens; the tokens left over fill
    shorter ones, each of a power of two, so that nothing is padded.
    """
    full, over = divmod(sum(size * count for size, count in counts.items()), length)
    sequences = [(-length, 0, full, 0)] if full else []
    powers = [1 << b for b in reversed(range(over.bit_length())) if over >> b & 1]
    sequences += [(-power, full + i, 1, 0) for i, power in enumerate(powers)]
    documents = [(-size, size, 0, 0, count) for size, count in counts.items() if size and count]
    heapq.heapify(documents)
    placed = []
    while documents:
        size, of, start, rank, count = heapq.heappop(documents)
        room, sequence, alike, offset = heapq.heappop(sequences)
        size, room, both = -size, -room, min(count, alike)
        taken = min(size, room)
        placed.append((of, start, rank, taken, sequence, offset))
        if alike > both:
            heapq.heappush(sequences, (-room, sequence + both, alike - both, offset))
        if room > taken:
            heapq.heappush(sequences, (taken - room, sequence, both, offset + taken))
        if count > both:
            heapq.heappush(documents, (-size, of, start, rank + both, count - both))
        if size > taken:
            heapq.heappush(documents, (taken - size, of, start + taken, rank, both))
    return placed


class Placement:
    """Looks up the plan for many documents at once."""

    def __init__(self, placed: list[tuple[int, int, int, int, int, int]], length: int):
        self.length = length
        table = np.array(placed, np.int64).reshape(-1, 6)
        self.kinds = np.unique(table[:, 0] * length + table[:, 1])
        keys = self._keys(*table[:, :3].T)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], table[order, 2]
        self.taken, self.sequence, self.offset = table[order, 3:].T

    def _keys(self, of: np.ndarray, start: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.kinds, of * self.length + start) << RANK_BITS) + rank

    def find(self, of: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """For documents of length ``of``: ``document, start, taken, sequence, offset`` of every piece."""
        found = []
        left, start = np.arange(len(of)), np.zeros(len(of), np.int64)
        while len(left):
            at = np.searchsorted(self.keys, self._keys(of[left], start, rank[left]), side="right") - 1
            sequence = self.sequence[at] + rank[left] - self.ranks[at]
            found.append((left, start, self.taken[at], sequence, self.offset[at]))
            start = start + self.taken[at]
            more = start < of[left]
            left, start = left[more], start[more]
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def _ranks(sizes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The rank of each size among equal ones, counted on from ``seen``, which is updated."""
    order = np.argsort(sizes, kind="stable")
    kinds, first, counts = np.unique(sizes[order], return_index=True, return_counts=True)
    ranks = np.empty(len(sizes), np.int64)
    ranks[order] = np.arange(len(sizes)) - np.repeat(first - seen[kinds], counts)
    seen[kinds] += counts
    return ranks


def _encode(docs: DataFrame, path: str, end_id: int, length: int) -> DataFrame:
    """The stored tokens of every document, and the ranks of its parts among those of its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        encode, end = text_encoder(path).encode, np.array([end_id], np.uint32)
        seen, whole_seen = np.zeros(length, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [encode(t or "") for t in part.column("text").to_pylist()]
                ids = np.concatenate([piece for ids in encoded for piece in (ids, end)])
                counts = np.array([len(ids) + 1 for ids in encoded])
                ends = np.cumsum(counts)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                whole, rest = np.divmod(counts, length)
                columns = [
                    part.column("doc_id"),
                    tokens,
                    pa.array(counts),
                    pa.array(np.full(len(ends), task, np.int32)),
                    pa.array(whole),
                    pa.array(whole_seen + np.cumsum(whole) - whole),
                    pa.array(rest.astype(np.int32)),
                    pa.array(_ranks(rest, seen)),
                ]
                whole_seen += int(whole.sum())
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ENCODED.split(", ")])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED), "packing-tokens")


def _cut(placement: Placement):
    """Maps encoded documents with their global ranks to the pieces that the plan makes of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = placement.length
        for batch in batches:
            for part in slices(batch, "tokens", 16_000_000):
                whole, whole_rank, rest, rest_rank, total = (
                    part.column(name).to_numpy() for name in ("whole", "whole_rank", "rest", "rest_rank", "doc_tokens")
                )
                document = np.repeat(np.arange(len(whole)), whole)
                number = np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)
                ranks = whole_rank[document] + number
                of_whole, start, *place = placement.find(np.full(len(document), length), ranks)
                some = np.flatnonzero(rest)
                of_rest, rest_start, *rest_place = placement.find(rest[some].astype(np.int64), rest_rank[some])
                start = np.concatenate([start + number[of_whole] * length, rest_start + (whole * length)[some[of_rest]]])
                document = np.concatenate([document[of_whole], some[of_rest]])
                taken, sequence, offset = (np.concatenate(pair) for pair in zip(place, rest_place))

                order = np.lexsort([start, document])
                document, start, taken = document[order], start[order], taken[order]
                # The pieces of a document follow each other, so they share the buffer of its tokens.
                ends = np.cumsum(taken) * 4
                tokens = part.column("tokens")
                first = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset]
                offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32) + first)
                columns = [
                    part.column("doc_id").take(pa.array(document)),
                    pa.array(start),
                    pa.array(taken),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, tokens.buffers()[2]]),
                    pa.array(total[document]),
                    pa.array(sequence[order]),
                    pa.array(offset[order]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PIECES.split(", ")])

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut the tokens of ``doc_id, text`` into pieces and give each its place in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the sequence's tokens before it).  Every document is closed by ``end_id``, so null
    and empty texts are one token long.  Repeated rows are packed like different ones; an empty table
    gives no pieces.  Sequences are full, but for at most one of each smaller power of two.
    """
    encoded = _encode(docs, tokenizer or default_tokenizer(), end_id, length)
    rests = encoded.groupBy("task", F.col("rest").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    wholes = encoded.groupBy("task").agg(F.lit(length).alias("size"), F.sum("whole").alias("n"))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(
        rests.union(wholes.select("task", "size", "n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
        "packing-lengths",
    )
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # up to length + 1 rows
    placement = Placement(plan_sequences(histogram, length), length)

    rests = counts.where(F.col("size") < length).select("task", F.col("size").alias("rest"), F.col("before").alias("rest_before"))
    wholes = counts.where(F.col("size") == length).select("task", F.col("before").alias("whole_before"))
    ranked = encoded.join(stored(rests.join(wholes, "task"), "packing-ranks"), ["task", "rest"])
    return ranked.select(
        "doc_id",
        "tokens",
        "doc_tokens",
        "whole",
        (F.col("whole_rank") + F.col("whole_before")).alias("whole_rank"),
        "rest",
        (F.col("rest_rank") + F.col("rest_before")).alias("rest_rank"),
    ).mapInArrow(_cut(placement), PIECES)
