"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtrail.llm import exact_duplicates, near_duplicates, passages
from gridtrail.llm.components import connected_components
from gridtrail.llm.shared_keys import shared_keys

ROWS = "doc_id long, text string, keep_id string, row string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def grouped(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return groups


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b", "ab ", "a\u00a0b", "x" * 200_000] + [prose(rng, 30) for _ in range(40)]
    texts += [" ".join(rng.choice(texts[7:12])) if rng.random() < 0.1 else rng.choice(texts[3:]) for _ in range(400)]
    return texts + ["the same text"] * 300


def test_exact_copies(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(copies)], ROWS)
    want = {i: (min(g)[1], len(g)) for g in grouped(copies).values() for _, i in g}
    # Small buckets split the directory and make copies overflow into pages.
    for size in (20_000, exact_duplicates.BUCKET_BYTES):
        rows = exact_duplicates.find_copies(docs, bucket_bytes=size).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows) and len(rows) == len(copies)
    kept = exact_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, _ in want.values()})


def test_colliding_keys_are_told_apart(spark, copies):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(copies)], ROWS)
    index = exact_duplicates.build_index(docs, ["doc_id"], key=F.length("text") % 3)
    assert index.select("text_sha256").distinct().count() == len(grouped(copies))


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", "", "")] * 5 + [(None, "b", "", "")] * 3, ROWS)
    assert sorted(r.text for r in exact_duplicates.drop_copies(docs).collect()) == ["a", "b"]
    assert exact_duplicates.drop_copies(docs.limit(0)).count() == 0


def test_directory_splits_until_buckets_fit():
    held = np.zeros(16, np.int64)
    held[3], held[8:] = 100, 2
    buckets = exact_duplicates.split_buckets(held, 16)
    assert sum(slots for _, slots, _ in buckets) == 16 and (3, 1, 7) in buckets and (8, 8, 1) in buckets


def near_classes(texts, similarity=0.8):
    bags = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        bags.append(Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))))
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = (a & b).total()
            if shared >= similarity * (a.total() + b.total() - shared):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in range(len(texts))}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "a b", "a b", "a  b\n", "w " * 300]
    common = prose(rng, 60)
    for _ in range(12):
        base = prose(rng, rng.choice([20, 80, 300])).split()
        for _ in range(rng.choice([1, 2, 8])):
            edited = [w if rng.random() > 0.01 else "edit" for w in base]
            texts.append(" ".join(edited))
        texts.append(common + " " + prose(rng, 12))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS)
    rows = near_duplicates.near_duplicates(docs).collect()
    want = near_classes(texts)
    assert {r.doc_id: r.class_id for r in rows} == want
    sizes = Counter(want.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in rows)
    again = docs.union(spark.createDataFrame([(None, "a b", "x", "y")], ROWS))
    kept = near_duplicates.drop_near_duplicates(again)
    assert kept.columns == docs.columns and kept.count() == len(sizes) + 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    for a, b in (((3, 1, 7), (5, 1, 2)), ((9, 1, 1), (1, 4, 1)), ((100, 2, 3), (70, 9, 1))):
        hits = []
        for _ in range(60):
            items = np.tile(rng.integers(1, 2**62, 3, dtype=np.uint64), 2)
            s = near_duplicates.bag_signatures(np.repeat([0, 1], 3), items, np.array(a + b), 2, 125)
            hits.append((s[0] == s[1]).mean())
        assert np.mean(hits) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_large_batches_keep_texts_apart():
    texts = pa.array([f"w{i} a b" for i in range(70_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(70_000)), texts], ["doc_id", "text"])
    rows = pa.Table.from_batches(near_duplicates._bags(5)(iter([batch])))
    assert rows["doc_id"].to_pylist() == list(range(70_000))
    assert set(pa.compute.list_value_length(rows["bag"]).to_pylist()) == {1}


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_passages_across_documents(spark):
    rng = random.Random(6)
    sentence = lambda: prose(rng, rng.randint(5, 9)).capitalize() + "."
    text = lambda n: " ".join(sentence() for _ in range(n))
    shared = text(12)
    texts = [text(20) for _ in range(8)] + [None, "", "Short.\nShort."]
    texts += [f"{text(4)}\n{shared}\n{text(3)}", shared, f"{text(3)} {shared} {text(5)}", f"{text(2)}\n{shared[:-3]}zz."]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS)
    rows = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == {11, 12, 13, 14}
    assert {r.doc_id for r in rows if not r.removed} == {11}
    assert all(r.first_doc_id == 11 for r in rows)
    for r in rows:
        assert texts[r.doc_id][r.start : r.end].strip(".z") in shared or r.doc_id == 14
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def marked(rows, texts):
    """The words of each document that lie in passages, in order."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = texts[r.doc_id][r.start : r.end].split()
        assert len(part) == r.words
        found[r.doc_id] += part
    return found


def test_passages_are_found_wherever_they_begin(spark):
    """Shared runs of 25 words and more inside lines, without sentence ends, and over short lines."""
    rng = random.Random(8)
    sentence = lambda: prose(rng, 11).capitalize() + "."
    texts, want = [], {}
    for i in range(30):
        words = (" ".join(sentence() for _ in range(5)) if i % 3 else prose(rng, 25 + i)).split()
        space = ["\n" if i % 3 == 2 and k % 6 == 5 else " " for k in range(len(words))]
        shared = "".join(map("".join, zip(words, space))).strip()
        for _ in range(2):
            want[len(texts)] = words
            texts.append(f"{prose(rng, rng.randint(1, 40))} {shared} {prose(rng, rng.randint(1, 40))}")
    below = prose(rng, 24)
    texts += [f"{prose(rng, 9)} {below} {prose(rng, 9)}" for _ in range(2)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS)
    rows = passages.repeated_passages(docs).collect()
    assert marked(rows, texts) == want
    assert all(r.removed == (r.doc_id % 2 == 1) and r.first_doc_id == r.doc_id // 2 * 2 for r in rows)


def test_paragraphs_do_not_depend_on_their_surroundings():
    rng = random.Random(9)
    line = lambda: " ".join(prose(rng, rng.randint(1, 9)) + rng.choice([".", "!", " .", "..", ""]) for _ in range(rng.randint(1, 9)))
    lines = [line() for _ in range(300)] + [". a b", "."]
    prints = lambda texts: passages.Paragraphs(pa.array(texts), 5).prints().tolist()
    alone = [p for x in lines for p in prints([x])]
    assert prints(lines) == alone == prints(["\n".join(lines)])


def test_short_lines_join_passages_and_removal_does_not_shorten_them(spark):
    rng = random.Random(10)
    a, b, c, d = (prose(rng, n) for n in (24, 5, 24, 15))
    # The long lines differ in their outer word, so no run of 25 words is shared.
    texts = [f"{a} x\n{b}\ny {c}", f"{a} z\n{b}\nw {c}", b]
    texts += [d, f"{d}\n{c[:-1]}", prose(rng, 30)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS)
    found = marked(passages.repeated_passages(docs).collect(), texts)
    assert found[0] == texts[0].split() and found[1] == texts[1].split()
    assert found[4] == texts[4].split() and not {2, 3, 5} & set(found)


def test_bands_reach_the_recall():
    for similarity in (0.6, 0.8, 0.9):
        bands, rows = passages.tune_bands(similarity)
        assert 1 - (1 - similarity**rows) ** bands >= 0.9999


def test_candidates_across_classes_miss_no_similar_pair(spark):
    """Variants of two bags: every pair that overlaps enough is listed, and far from all pairs are."""
    rng = np.random.default_rng(5)
    bases, odd = rng.integers(-(2**62), 2**62, (2, 40)), rng.integers(-(2**62), 2**62, 60)
    bags = {}
    for i in range(120):
        changed = rng.integers(0, 12)
        bags[i] = {*map(int, bases[i % 2][changed:]), *map(int, rng.choice(odd, changed, replace=False))}
    table = spark.createDataFrame([(i, sorted(bag)) for i, bag in bags.items()], "doc_id long, bag array<long>")
    early = near_duplicates._early_items(table, 0.8).withColumn("component", F.col("doc_id"))
    listed = {tuple(row) for row in near_duplicates._across(early, 0.8).collect()}
    similar = {(a, b) for a in bags for b in bags if a < b and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])}
    assert similar and similar <= listed
    assert len(listed) < 2 * len(similar)


def test_rows_with_their_text_carry_it_once(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "stored", lambda df, name: df)
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, None)], "doc_id long, text string")
    index = exact_duplicates.build_index(docs, docs.columns)
    assert len({r.text_sha256 for r in index.collect()}) == 2
    assert "body" not in index._jdf.queryExecution().analyzed().toString()


def test_shared_keys_are_found_across_slices_and_batches(spark):
    rng = random.Random(8)
    rows = [(rng.choice([7, 4096 + 7, 2 * 4096 + 7, rng.randint(-(10**6), 10**6)]), rng.randint(0, 300), i % 3) for i in range(3000)]
    # The key 5 has one id only, however often it occurs.
    rows += [(5, 1, i % 3) for i in range(50)]
    docs = spark.createDataFrame([(" ".join(map(str, row)),) for row in rows], "text string").repartition(7)

    def scan(part):
        numbers = np.array([text.split() for text in part.column("text").to_pylist()], np.int64).reshape(-1, 3)
        return list(numbers.T)

    ids = defaultdict(set)
    for key, i, _ in rows:
        ids[key].add(i)
    found_at = {}
    for limit in ("10000", "2"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
        try:
            found_at[limit] = {tuple(row) for row in shared_keys(docs, scan, ["key", "id", "value"]).collect()}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {row for row in rows if len(ids[row[0]]) > 1}
    assert found_at["10000"] == expected
    assert found_at["2"] == expected
