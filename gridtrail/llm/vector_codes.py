"""Vectors compressed to a few bytes: each part of a vector becomes the number of a similar codebook entry.

Codebooks are learned by Lloyd's rounds, which assign every part to its nearest entry and move each
entry to the mean of its parts.  Each block of vectors keeps a cover tree per part position, built
once and used in all rounds.  A node knows how far its points lie from its centre, so by the triangle
inequality one comparison can show that all of them have the same nearest entry; their sum is then
read from running sums.  Only nodes between entries are opened, and only points of ambiguous leaves
are compared one by one.

Everything is computed with whole numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

SCALE = 256
#: Scaled components are held within this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
BLOCK_VECTORS = 4096
LEAF_POINTS = 8
TREE = "order array<int>, first array<int>, last array<int>, radius array<double>, child array<int>, children array<int>"


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Between points along the last axis; the other axes are matched up."""
    total = np.zeros(np.broadcast_shapes(points.shape, others.shape)[:-1], np.int64)
    for i in range(points.shape[-1]):
        total += (points[..., i] - others[..., i]) ** 2
    return total


def nearest(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry in the codebook of each point's part, and the squared distances to it and to the next."""
    entry, best, second = (np.empty(len(points), np.int64) for _ in range(3))
    for at in range(0, len(points), 1 << 14):
        rows = slice(at, at + (1 << 14))
        distances = squared_distances(points[rows, None], books[part[rows]])
        entry[rows] = distances.argmin(axis=1)
        best[rows] = distances.min(axis=1)
        np.put_along_axis(distances, entry[rows, None], np.iinfo(np.int64).max, axis=1)
        second[rows] = distances.min(axis=1)
    return entry, best, second


def positions(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from ``first`` up to ``last``, one run after another."""
    lengths = last - first
    return np.arange(lengths.sum()) + np.repeat(last - np.cumsum(lengths), lengths)


class CoverTrees:
    """One cover tree for each of several equally large sets of points, kept level by level in flat arrays.

    ``order`` lists the points so that every node holds the run from ``first`` to ``last``, with its
    centre in front.  Children lie within half their parent's level scale of their centre, and the
    centres of siblings are further apart than that.
    """

    def __init__(self, points: np.ndarray, order, first, last, radius, child, children):
        self.points, self.order = points, order
        self.first, self.last, self.radius, self.child, self.children = first, last, radius, child, children

    @classmethod
    def grow(cls, points: np.ndarray, sets: int) -> CoverTrees:
        order, size = np.arange(len(points)), len(points) // sets
        first, last = np.arange(sets) * size, np.arange(1, sets + 1) * size
        levels, scale, known = [], None, sets
        while len(first):
            # Runs of the level's nodes, point by point.
            node = np.repeat(np.arange(len(first)), last - first)
            at = positions(first, last)
            here = points[order[at]]
            away = squared_distances(here, points[order[first]][node])
            radius = np.sqrt(np.maximum.reduceat(away, np.cumsum(last - first) - (last - first)))
            scale = 2.0 ** np.ceil(np.log2(max(radius.max(), 1))) / 2 if scale is None else scale / 2
            split = (last - first > LEAF_POINTS) & (radius > 0)

            # The points outside their centre's reach get the first of them as a new centre, again and again.
            cover = np.zeros(len(node), np.int64)
            left = np.flatnonzero(split[node] & (away > scale * scale))
            number = 0
            while len(left):
                number += 1
                parents, starts, which = np.unique(node[left], return_index=True, return_inverse=True)
                near = squared_distances(here[left], here[left[starts]][which]) <= scale * scale
                cover[left[near]] = number
                left = left[~near]
            inner = np.flatnonzero(split[node])
            moved = inner[np.lexsort([cover[inner], node[inner]])]
            order[at[inner]] = order[at[moved]]
            child = node[moved] * (number + 1) + cover[moved]
            starts = np.flatnonzero(np.diff(child, prepend=-1))
            children = np.bincount(node[moved][starts], minlength=len(first))
            levels.append((first, last, radius, known + np.cumsum(children) - children, children))
            known += len(starts)
            first, last = at[inner][starts], at[inner][np.append(starts[1:], len(inner)) - 1] + 1 if len(starts) else starts
        return cls(points, order, *(np.concatenate(column) for column in zip(*levels)))

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points in ``order`` that share their nearest entry: ``first, last, entry``.

        Of equally near entries the first counts.  ``books`` has a codebook for each set of points.
        """
        size = len(self.points) // len(books)
        runs, nodes = [], np.arange(len(books))
        while len(nodes):
            first, last, radius = self.first[nodes], self.last[nodes], self.radius[nodes]
            entry, best, second = nearest(self.points[self.order[first]], first // size, books)
            # A point of the node is nearer to the entry than to any other if the distances differ by two radii.
            sure = (radius == 0) | (np.sqrt(second) - np.sqrt(best) > 2 * radius + 1e-6)
            runs.append((first[sure], last[sure], entry[sure]))
            leaf = ~sure & (self.children[nodes] == 0)
            if leaf.any():
                each = positions(first[leaf], last[leaf])
                runs.append((each, each + 1, nearest(self.points[self.order[each]], each // size, books)[0]))
            opened = nodes[~sure & ~leaf]
            nodes = positions(self.child[opened], self.child[opened] + self.children[opened])
        return tuple(np.concatenate(column) for column in zip(*runs))

    def sums(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of points nearest to each entry and the sums of their components."""
        first, last, entry = self.assign(books)
        running = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points[self.order], axis=0)])
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        where = first // (len(self.points) // len(books)), entry
        np.add.at(counts, where, last - first)
        np.add.at(sums, where, running[last] - running[first])
        return counts, sums


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """The stored blocks: the rows of each, their whole-number components and the trees over their parts."""
    tree = T.StructType.fromDDL(TREE)
    rows, components = (T.StructField(name, T.ArrayType(kind)) for name, kind in (("rows", vectors.schema["row"].dataType), ("components", T.IntegerType())))
    schema = T.StructType([rows, components, *tree])
    most = max(1, min(BLOCK_VECTORS, (1 << 22) // max(1, parts * width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                block = batch.slice(at, most)
                n = block.num_rows
                components = block.column("components").flatten()
                # One set of points for each part position.
                points = components.to_numpy().reshape(n, parts, width).swapaxes(0, 1).reshape(n * parts, width)
                trees = CoverTrees.grow(points.astype(np.int64), parts)
                arrays = [pa.array(getattr(trees, f.name), pa.float64() if f.name == "radius" else pa.int32()) for f in tree]
                yield pa.RecordBatch.from_arrays(list(map(_one_list, [block.column("row"), components, *arrays])), schema.names)

    return stored(vectors.mapInArrow(run, schema), "vector-blocks")


def _trees(block: dict, parts: int, width: int) -> CoverTrees:
    points = block.pop("components").astype(np.int64).reshape(-1, parts, width).swapaxes(0, 1).reshape(-1, width)
    return CoverTrees(points, **block)


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    """The rows and the arrays of each block."""
    for i in range(batch.num_rows):
        arrays = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names if name != "rows"}
        yield batch.column("rows")[i].values if "rows" in batch.schema.names else None, arrays


def _move(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one more round; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, block in _read(batch):
                counts, sums = _trees(block, parts, width).sums(books)
                total += np.concatenate([sums, counts[..., None]], axis=2)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "amount"])

    amounts = blocks.drop("rows").mapInArrow(run, "cell long, amount long").groupBy("cell").agg(F.sum("amount").alias("amount"))
    total = np.zeros(books.size + parts * entries, np.int64)
    for row in amounts.collect():  # one row for each number in the codebooks, and one for each entry
        total[row["cell"]] = row["amount"]
    total = total.reshape(parts, entries, width + 1)
    counts = total[..., -1:]
    return np.where(counts > 0, total[..., :-1] // np.maximum(counts, 1), books)


def encode_vectors(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as an array of shape (parts, entries, part length).

    The codes have all columns of ``vectors`` but the vector, with ``code`` (``parts`` numbers of
    entries, as an array) and ``error`` (squared distance of the coded vector to the real one, both
    in steps of 1/256).  Dropped are vectors that are null or hold null, NaN or infinite components,
    and those of another length than most.  Components beyond 65,536 count as that.  Codebooks start from
    the vectors with the smallest ``key`` (null last, then by components); fewer vectors than ``entries``
    give fewer entries.  Without vectors there are no codes and the codebooks are empty.  Raises
    ``ValueError`` if the length can't be cut into ``parts``.
    """
    values = F.col(f"`{vector}`")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = F.lit(float(LARGEST))
    scaled = F.transform(values, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, most), -most)).cast("int"))
    kept = vectors.where(values.isNotNull() & ~bad)
    length = kept.agg(F.mode(F.size(values), deterministic=True)).first()[0]
    if (length or 0) % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector]
    kept = kept.where(F.size(values) == F.lit(length))
    first = kept.select(F.col(f"`{key}`").alias("key"), scaled.alias("c")).orderBy(F.col("key").asc_nulls_last(), "c").limit(entries)
    starts = [r["c"] for r in first.collect()]
    books = np.array(starts, np.int64).reshape(len(starts), parts, (length or 0) // parts).swapaxes(0, 1)
    width = books.shape[2]

    blocks = _blocks(kept.select(F.struct(*others).alias("row"), scaled.alias("components")), parts, width)
    for _ in range(rounds if books.size else 0):
        books = _move(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _read(batch):
                trees, n = _trees(block, parts, width), len(rows)
                start, end, entry = trees.assign(books)
                code = np.empty(n * parts, np.int64)
                code[trees.order[positions(start, end)]] = np.repeat(entry, end - start)
                part = np.repeat(np.arange(parts), n)
                error = squared_distances(trees.points, books[part, code]).reshape(parts, n).sum(axis=0)
                codes = pa.array(code.reshape(parts, n).T.ravel(), pa.int32())
                columns = [rows, pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * parts, pa.int32()), codes), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    fields = [T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]
    schema = T.StructType([T.StructField("row", kept.select(F.struct(*others).alias("row")).schema["row"].dataType), *fields])
    return blocks.mapInArrow(run, schema).select("row.*", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers, part by part and entry by entry, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
