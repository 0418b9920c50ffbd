"""Packed documents: every token in one place, no padding, and tokens equal to the tokenizers library's."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridtrail.llm.packing import Placement, pack_documents, plan_sequences
from gridtrail.llm.pieces import default_tokenizer


def check_sequences(pieces, length):
    """``pieces``: sequence, offset and length.  All sequences are full or of different powers of two."""
    of = defaultdict(list)
    for sequence, offset, taken in pieces:
        of[sequence].append((offset, taken))
    short = []
    for held in of.values():
        end = 0
        for offset, taken in sorted(held):
            assert offset == end and taken > 0
            end += taken
        if end != length:
            short.append(end)
    assert len(set(short)) == len(short) and all(s < length and s & (s - 1) == 0 for s in short)
    assert sorted(of) == list(range(len(of)))


@pytest.mark.parametrize("length", [8, 100, 2048])
def test_plan_fills_all_sequences(length):
    rng = random.Random(length)
    counts = {size: int(rng.expovariate(1) * 30) for size in range(1, length + 1)}
    placement = Placement(plan_sequences(counts, length), length)
    of = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    document, start, taken, sequence, offset = placement.find(of, rank)
    check_sequences(zip(sequence.tolist(), offset.tolist(), taken.tolist()), length)
    ends = np.zeros(len(of), np.int64)
    for d, s, t in sorted(zip(document.tolist(), start.tolist(), taken.tolist())):
        assert ends[d] == s
        ends[d] += t
    assert (ends == of).all()


def test_plan_does_not_grow_with_the_number_of_documents():
    rng = random.Random(1)
    few = {size: rng.randint(0, 50) for size in range(1, 2049)}
    assert len(plan_sequences({s: n * 10**7 for s, n in few.items()}, 2048)) < 3 * len(plan_sequences(few, 2048))


def test_pieces_hold_the_tokens_of_their_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "word " * 400, "é日本 x" * 90, *(" ".join(rng.choices(["ab", "the", "#1", "Zug\n"], k=rng.randint(0, 90))) for _ in range(300))]
    texts += ["the same text"] * 200
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tokens int").repartition(7)
    rows = pack_documents(docs, length=64).collect()
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 64)
    library = Tokenizer.from_file(default_tokenizer())
    # Two documents share an id, so their pieces are told apart by the tokens alone.
    want, got = defaultdict(list), defaultdict(list)
    for i, t in enumerate(texts):
        want[i // 2] += [*library.encode(t or "", add_special_tokens=False).ids, 1]
    for r in rows:
        tokens = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(tokens) == r.length <= r.doc_tokens - r.start
        got[r.doc_id] += tokens
    assert {d: sorted(ids) for d, ids in got.items()} == {d: sorted(ids) for d, ids in want.items()}


def test_one_document_or_none(spark):
    docs = spark.createDataFrame([(1, "word " * 300)], "doc_id long, text string")
    rows = sorted(pack_documents(docs, length=64).collect(), key=lambda r: r.start)
    ids = [*Tokenizer.from_file(default_tokenizer()).encode("word " * 300, add_special_tokens=False).ids, 1]
    assert np.frombuffer(b"".join(r.tokens for r in rows), "<u4").tolist() == ids
    assert pack_documents(docs.limit(0)).count() == 0
