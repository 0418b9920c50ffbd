"""Rows whose key occurs with more than one id, where most keys occur with one only.

Texts have many more keys than rows of their own.  The keys of a slice of texts are therefore
shuffled in packed columns, one row for each of ``PARTS`` parts of all keys, and each part is
searched with numpy.  Only the rows that are found become rows of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .pieces import slices

PARTS = 4096


def _pack(columns: list[np.ndarray]) -> list[pa.Array]:
    """The number of each part that has rows, and every column's values there as bytes."""
    part = (columns[0] & (PARTS - 1)).astype(np.uint16)
    order, counts = np.argsort(part, kind="stable"), np.bincount(part, minlength=PARTS)
    filled = np.flatnonzero(counts)
    ends = pa.py_buffer(np.concatenate([[0], 8 * np.cumsum(counts[filled])]).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(filled), [None, ends, pa.py_buffer(c[order])]) for c in columns]
    return [pa.array(filled.astype(np.int32)), *packed]


def _search(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` of ``key, id, value`` with a shared key, and those that later rows of the same keys have to be compared with."""
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    count = np.diff(first, append=rows.shape[1])
    low, high = (np.repeat(f.reduceat(rows[1], first), count) for f in (np.minimum, np.maximum))
    new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
    return rows[:, new & (low < high)], rows[:, new & ((rows[1] == low) | (rows[1] == high))]


def shared_keys(docs: DataFrame, scan: Callable[[pa.RecordBatch], list[np.ndarray]], names: list[str]) -> DataFrame:
    """The rows made by ``scan`` whose key has two or more ids; some may be repeated.

    ``scan`` gives the key, id and value of each row for a slice of ``docs``, which has a ``text``,
    as 64-bit integers.  ``names`` are the names of the three columns.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(_pack(scan(part)), ["part", *names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            more = np.stack([np.frombuffer(b"".join(batch.column(name).to_pylist()), np.int64) for name in names])
            found, held = _search(np.concatenate([held, more], axis=1))
            # Rows come by part, so only the last part can go on in the next batch.
            held = held[:, held[0] & (PARTS - 1) == batch.column("part")[-1].as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names)

    packed = docs.mapInArrow(pack, "part int, " + ", ".join(f"{name} binary" for name in names))
    ordered = packed.repartition("part").sortWithinPartitions("part")
    return ordered.mapInArrow(search, ", ".join(f"{name} long" for name in names))
