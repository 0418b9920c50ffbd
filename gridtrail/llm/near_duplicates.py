"""Near duplicates by weighted MinHash over word shingles, with exact verification.

A document is the multiset of its runs of five words.  Two documents are near duplicates when
the weighted Jaccard similarity of their multisets (overlap over union) reaches a threshold.

Signature (BagMinHash): every shingle owns Poisson processes, one for each dyadic part [0, 1),
[1, 2), [2, 4), ... of the weight axis, seeded by the shingle and the part.  A point has a time,
a weight coordinate and one of the signature's components.  A document sees the points below its
weight for that shingle; each component keeps the earliest.  Two documents agree in a component
with a probability equal to their similarity, whatever the weights, and only points up to a small
time have to be made.

Candidates share all components of one band.  A bucket of many documents isn't expanded into all
its pairs: its members are first compared with one hub, the member that meets most others.
Members that still belong to different classes are then compared where their rarest shingles
allow enough overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .pieces import slices
from .shingles import mix, scan_words, shingles
from .storage import stored

SHINGLE = 5
BANDS, ROWS = 25, 5


def weighted(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(group, shingle)`` with their counts; shingles are cut to 48 bits, groups must be below 65,536."""
    keys = np.sort((group.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return (keys[first] >> np.uint64(48)).astype(np.int64), keys[first] << np.uint64(16), np.diff(first, append=len(keys))


def bag_signatures(group: np.ndarray, item: np.ndarray, weight: np.ndarray, groups: int, components: int) -> np.ndarray:
    """A row of ``components`` 64-bit values for each group, from distinct items with whole weights of at least 1."""
    signature = np.full(groups * components, np.iinfo(np.uint64).max, np.uint64)
    parts = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    owner = np.repeat(np.arange(len(item)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part > 0, 2.0 ** (part - 1), 0.0)
    width = np.where(part > 0, low, 1.0)
    room = weight[owner] - low
    seed = mix(item[owner] + part.astype(np.uint64))
    of = group[owner]
    total = np.bincount(group, weight, groups)
    horizon = components * (np.log(components) + 3) / np.maximum(total, 1)
    todo = np.flatnonzero(np.isin(of, np.flatnonzero(total > 0)))
    while len(todo):
        live, time, step = todo, np.zeros(len(todo)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * 0xD1342543DE82EF95 % 2**64))
            time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / width[live]
            near = time <= horizon[of[live]]
            live, time, draw = live[near], time[near], draw[near]
            more = mix(draw)
            y = (more >> np.uint64(40)) * 2.0**-24 * width[live]
            seen = y < room[live]
            slot = of[live] * components + ((more & np.uint64(0xFFFFFFFF)) % np.uint64(components)).astype(np.int64)
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
            np.minimum.at(signature, slot[seen], value[seen])
        # A component without a point needs a later horizon; that is rare.
        short = (signature.reshape(groups, components) == np.iinfo(np.uint64).max).any(axis=1) & (total > 0)
        horizon = horizon * 2
        todo = np.flatnonzero(short[of])
    return signature.reshape(groups, components)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys ^ signature[:, i * bands : (i + 1) * bands]) + np.uint64(i)
    return mix(keys).view(np.int64)


def _sign(bands: int, rows: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan_words(part.column("text"))
                group, hashes = shingles(words.text, words.hash, size)
                keys = band_keys(bag_signatures(*weighted(group, hashes), part.num_rows, bands * rows), bands, rows)
                count = np.bincount(group, minlength=part.num_rows)
                ends = np.concatenate([[0], np.cumsum(count)])
                prints = []
                for salt in (1, 2):  # order-free sums over the shingles: equal for equal multisets
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)])
                    prints.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                offsets = np.arange(0, part.num_rows * bands + 1, bands, dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), *prints, lists], ["doc_id", "size", "print_a", "print_b", "keys"]
                )

    return run


def _bags(size: int):
    """Each document's shingles with repeats told apart, so that bags can be compared as sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan_words(part.column("text"))
                group, item, count = weighted(*shingles(words.text, words.hash, size))
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                bag = mix(np.repeat(item, count) + nth.astype(np.uint64)).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(group, count, part.num_rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(bag))], ["doc_id", "bag"]
                )

    return run


def _similar(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose bags overlap enough."""
    both = pairs.join(bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
    both = both.join(bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b")
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return both.where(shared >= similarity * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b")


def _with_hubs(placed: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of each item with one other of its bucket, the one that shares most buckets.

    ``placed`` has ``key, doc_id, component, size``.  The pairs grow with its rows, however full a
    bucket is.  Pairs of one component, or too unlike in size, are left out.
    """
    members = placed.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
    company = placed.join(members, "key").groupBy("doc_id").agg(F.sum("members").alias("company"))
    other = F.struct("company", F.col("doc_id").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component"))
    hubs = placed.join(company, "doc_id").groupBy("key").agg(F.max(other).alias("hub")).select("key", "hub.*")
    close = F.least("size", "other_size") >= similarity * F.greatest("size", "other_size")
    pair = [F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")]
    return placed.join(hubs, "key").where(close & (F.col("component") != F.col("other_component"))).select(*pair).distinct()


def _apart(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """``placed`` with the present components, reduced to the buckets that hold more than one."""
    labelled = placed.drop("component").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return labelled.join(mixed.select("key"), "key", "left_semi")


MARKS = [f"marks_{i}" for i in range(4)]


def _early_items(bags: DataFrame, similarity: float) -> DataFrame:
    """The items by which similar bags must meet, from ``doc_id, bag``: ``key, doc_id, size, left, shared, marks_0..3``.

    With every bag in one common order, rarest items first, similar bags share an item so early
    that the items from there on suffice for the overlap they need.  Items of one bag only can't be
    shared but hold their places, which rules out most texts that have just a passage in common.
    ``shared`` counts the bag's items that others have too.  The marks are 256 bits, each telling
    whether an odd number of those items falls on it.
    """
    items = bags.select("doc_id", F.size("bag").alias("size"), F.explode("bag").alias("key"))
    spread = items.groupBy("key").agg(F.count(F.lit(1)).alias("bags")).where("bags > 1")
    mine = Window.partitionBy("doc_id")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 2) & 63 AS int))")
    marks = {name: F.bit_xor(F.when(F.col("key").bitwiseAND(3) == i, bit).otherwise(0)).over(mine) for i, name in enumerate(MARKS)}
    ranked = items.join(spread, "key").withColumns(
        {"shared": F.count(F.lit(1)).over(mine), "rank": F.row_number().over(mine.orderBy("bags", "key")), **marks}
    )
    return ranked.withColumn("left", F.col("shared") - F.col("rank") + 1).where(F.col("left") >= similarity * F.col("size")).drop("bags", "rank")


def _across(early: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different components that may be similar; none is missed.

    Every bit in which the marks of two bags differ stands for at least one item that only one of
    them has, so the marks bound the overlap from above and rule out nearly all unlike small bags.
    """
    a, b = early.alias("a"), early.alias("b")
    needed = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    fits = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
    fits &= F.least("a.left", "b.left") >= needed
    unlike = sum((F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in MARKS), F.lit(0))
    fits &= F.col("a.shared") + F.col("b.shared") - unlike >= 2 * needed
    pair = [F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")]
    return a.join(b, fits).select(*pair).distinct()


def similar_classes(placed: DataFrame, bags_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``id, component`` of all items linked to another by a similarity of at least ``similarity``.

    ``placed`` has a row ``key, doc_id, size`` for each item and bucket it shares with others;
    ``bags_of`` gives ``doc_id, bag`` for a table of ``doc_id``.  Items are compared with one other
    of each bucket, then with one other of each word run they must share, and pairs are listed only
    between the components that are still apart.
    """
    bags = stored(bags_of(placed.select("doc_id").distinct()), "bags")

    def similar(pairs: DataFrame) -> DataFrame:
        return stored(_similar(stored(pairs, "pairs"), bags, similarity), "similar")

    links = similar(_with_hubs(placed.withColumn("component", F.col("doc_id")), similarity))
    classes = stored(connected_components(links), "classes")
    open_ids = _apart(placed, classes).select("doc_id").distinct()
    early = stored(_apart(_early_items(bags.join(open_ids, "doc_id", "left_semi"), similarity), classes), "items")
    for pairs_of in (_with_hubs, _across):
        more = similar(pairs_of(early, similarity))
        if not more.isEmpty():
            links = links.union(more)
            classes = stored(connected_components(links), "classes")
            early = stored(_apart(early, classes), "items")
    return classes


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The class of near duplicates of every document: ``doc_id, class_id, class_size, kept``.

    ``docs`` has integer ``doc_id`` and ``text``.  A class holds the documents connected through
    similar pairs; ``class_id`` is its smallest ``doc_id``, which is the one kept.  Texts of fewer
    than five words are compared as a whole; null and empty texts are equal to each other.
    Rows without a ``doc_id`` aren't compared: their class is null and they are kept.  Rows that
    repeat a ``doc_id`` share its class.
    """
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, size long, print_a long, print_b long, keys array<long>"
    signed = stored(known.mapInArrow(_sign(bands, rows, shingle), schema), "signatures")
    copies = signed.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"))
    first = signed.join(copies, ["print_a", "print_b"]).where("doc_id = first AND size > 0").select("doc_id", "size", "keys")
    placed = first.select("doc_id", "size", F.explode("keys").alias("key")).distinct()
    crowded = placed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    placed = stored(placed.join(crowded, "key", "left_semi"), "buckets")

    def bags_of(ids: DataFrame) -> DataFrame:
        texts = known.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")
        return texts.mapInArrow(_bags(shingle), "doc_id long, bag array<long>").dropDuplicates(["doc_id"])

    classes = similar_classes(placed, bags_of, similarity).withColumnRenamed("id", "first")
    every = signed.join(copies, ["print_a", "print_b"]).join(classes, "first", "left")
    every = every.select("doc_id", F.coalesce("component", "first").alias("class_id"))
    sizes = every.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    result = every.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
    rest = docs.where("doc_id IS NULL").select(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit(True))
    return result.union(rest)


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of every class, all columns kept; rows without a ``doc_id`` stay."""
    dropped = near_duplicates(docs, similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
