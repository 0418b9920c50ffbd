"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical without their white space.  A text's key is a 64-bit
hash of that form, and the leading bits of the key choose its bucket.  The directory starts
with one bucket for all keys; while a bucket holds too many bytes, the directory is doubled
and the bucket split by its next bit.  Each owner task takes one bucket, that is, one range of
keys: it chains the different texts that share a key, comparing them byte by byte, and writes
its rows to the index.  A bucket that no further bit can split, because copies of one text fill
it, overflows into pages with an owner each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored
from .text import text_or_empty

SPACE_BYTES = b" \t\n\x0b\f\r"
MAX_DEPTH = 16
BUCKET_BYTES = 24 << 20


def text_key(text: Column | str) -> Column:
    """64-bit hash of the text without white space."""
    bare = text_or_empty(text)
    for c in SPACE_BYTES.decode():
        bare = F.replace(bare, F.lit(c), F.lit(""))
    return F.xxhash64(bare)


def split_buckets(slot_bytes: np.ndarray, bucket_bytes: int) -> list[tuple[int, int, int]]:
    """The directory as ``(first slot, slots, pages)`` for each bucket, from the bytes in each of 2**n slots.

    Starts with depth 0 and doubles until no bucket is overfull or its range is one slot.
    """
    sums = np.concatenate([[0], np.cumsum(slot_bytes)])
    buckets, settled = [(0, len(slot_bytes))], []
    while buckets:
        overfull = []
        for first, slots in buckets:
            held = sums[first + slots] - sums[first]
            if held <= bucket_bytes or slots == 1:
                settled.append((first, slots, max(1, -(-int(held) // bucket_bytes))))
            else:
                overfull += [(first, slots // 2), (first + slots // 2, slots // 2)]
        buckets = overfull
    return sorted(settled)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bucket's rows with the digest of the text they equal and a number of their own."""
    from pyspark import TaskContext

    serial = TaskContext.get().partitionId() << 40
    chains: dict[int, list[tuple[bytes, str]]] = {}
    for batch in batches:
        digests = []
        bodies = batch.column("body") if "body" in batch.schema.names else batch.column("row").field("text")
        bodies = bodies.cast(pa.binary()).to_pylist()
        for key, body in zip(batch.column("key").to_pylist(), bodies):
            body = (body or b"").translate(None, SPACE_BYTES)
            chain = chains.setdefault(key, [])
            digest = next((d for other, d in chain if other == body), None)
            if digest is None:
                digest = hashlib.sha256(body).hexdigest()
                chain.append((body, digest))
            digests.append(digest)
        numbers = pa.array(np.arange(serial, serial + batch.num_rows))
        serial += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), batch.column("points"), pa.array(digests, pa.string()), numbers],
            ["row", "doc_id", "points", "text_sha256", "serial"],
        )


def build_index(docs: DataFrame, keep: list[str], key: Column | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The stored index: ``row`` (the columns ``keep``), ``doc_id``, ``points`` (the text's length), ``text_sha256``, ``serial``."""
    # Texts are most of the data, so each is shuffled once: in the row if that has it.
    extra, body = ([], F.col("row.text")) if "text" in keep else ([F.col("text").alias("body")], F.col("body"))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        "doc_id",
        F.length(text_or_empty("text")).cast("long").alias("points"),
        *extra,
        (text_key("text") if key is None else key).alias("key"),
    )
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    held = keyed.groupBy(slot.alias("slot")).agg(F.sum(F.coalesce(F.octet_length(body), F.lit(0)) + 16).alias("bytes"))
    slot_bytes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in held.collect():  # at most 2**MAX_DEPTH rows of two numbers
        slot_bytes[row["slot"]] = row["bytes"]
    buckets = split_buckets(slot_bytes, bucket_bytes)

    owner, directory = 0, []
    for first, slots, pages in buckets:
        directory += [(s, owner, pages) for s in range(first, first + slots)]
        owner += pages
    directory = docs.sparkSession.createDataFrame(directory, "slot int, owner int, pages int")
    routed = keyed.withColumn("slot", slot).join(F.broadcast(directory), "slot")
    page = F.pmod(F.xxhash64("doc_id", "points"), F.col("pages")).cast("int")
    routed = routed.withColumn("owner", F.col("owner") + page).repartitionById(owner, "owner")
    fields = [T.StructField("text_sha256", T.StringType()), T.StructField("serial", T.LongType())]
    schema = T.StructType([*keyed.select("row", "doc_id", "points").schema.fields, *fields])
    return stored(routed.select(*keyed.columns).mapInArrow(_own, schema), "exact-index")


def _groups(index: DataFrame) -> DataFrame:
    """Per text its copies and the row that stays: most code points, then smallest ``doc_id``, null last."""
    best = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id", "serial"))
    groups = index.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    return groups.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.serial").alias("keep"))


def find_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null texts count as empty, and all empty texts are equal.  Of equal texts the one with the
    most code points stays, then the smallest ``doc_id`` (null last); of fully repeated rows any one.
    """
    index = build_index(docs, ["doc_id"], bucket_bytes=bucket_bytes)
    kept = (F.col("serial") == F.col("keep")).alias("kept")
    return index.join(_groups(index), "text_sha256").select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    index = build_index(docs, docs.columns, bucket_bytes=bucket_bytes)
    keepers = _groups(index).select(F.col("keep").alias("serial"))
    return index.join(keepers, "serial", "left_semi").select("row.*")
