"""Token encoding, decoding and the token files, against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from gridtrail.llm import bpe, pieces, token_files
from gridtrail.llm.pieces import default_tokenizer

ODD = [
    None, "", " ", "  a   b \n  c", "it's I'LL we've", "<|endoftext|>x <|endoftext|> y", "a" * 3000, "日本語 テキスト　x  y", "\x1c \x1d a",
    " lead", "trail ", "\n\n\n", "💩💩 x", "!!!???---====-----" * 9, "\r\n \t x", "word " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    signs = "ab \n\t'sthe-=.0123é日　 "
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")


def test_tokens_equal_the_library(docs, texts, library):
    for r in bpe.decode(bpe.encode(docs)).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.tokens == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_whole_texts_equal_the_library(texts, library):
    encoder = pieces.text_encoder(default_tokenizer())
    for text in [*filter(None, texts), " " * 500_000 + "a", "\n" * 500_000]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_are_cut_before_words_only(texts):
    cut, counts = pieces.cut_pieces(pa.array(["not this", *texts])[1:])
    found, at = cut.to_pylist(), np.concatenate([[0], np.cumsum(counts)])
    for text, a, b in zip(texts, at[:-1], at[1:], strict=True):
        assert "".join(found[a:b]) == (text or "")
        assert all(p[0] == " " and not p[1].isspace() for p in found[a + 1 : b])
    assert pieces.cut_pieces(pa.array(["it is “so”  x ", " y"]))[0].to_pylist() == ["it", " is", " “so” ", " x ", " y"]


def test_marks_after_words_make_no_new_pieces(library):
    encoder = token_files.library_encoder.__wrapped__(default_tokenizer())
    text = "a harbour, harbour. harbour's harbour\n\nx<|endoftext|> harbour!"
    assert encoder.encode(pa.array([text, None, "a", ", b"]))[0].tolist() == [
        i for part in (text, "a", ", b") for i in library.encode(part, add_special_tokens=False).ids
    ]
    assert [piece for piece in encoder.codes if "harbour" in piece] == [" harbour"]


def test_empty_table(docs):
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_files_hold_all_documents_in_order(spark, docs, texts, library, tmp_path):
    manifest = token_files.write_token_files(docs.orderBy(F.desc("doc_id")), str(tmp_path), length=64)
    rows = sorted(token_files.read_documents(spark, manifest).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_sequences_are_views_into_the_file(spark, docs, tmp_path):
    manifest = token_files.write_token_files(docs, str(tmp_path), length=64).orderBy("partition").collect()
    total = 0
    for row in manifest:
        file = token_files.SequenceFile(row.path)
        for i in range(len(file)):
            ids, mask = file[i]
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            total += mask.true_count
    assert total == sum(r.tokens for r in manifest)
    with pytest.raises(IndexError):
        file[len(file)]
    assert len(os.listdir(tmp_path)) == len(manifest)


def test_no_documents_give_no_files(spark, docs, tmp_path):
    assert token_files.read_documents(spark, token_files.write_token_files(docs.limit(0), str(tmp_path))).count() == 0


def test_long_batches_are_encoded_in_small_runs():
    docs = SimpleNamespace(schema=T.StructType([T.StructField("text", T.StringType())]), mapInArrow=lambda run, schema: run)
    docs.drop = lambda name: docs
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 10_000] * 40})
    parts = list(bpe.encode(docs)([batch]))
    assert sum(part.num_rows for part in parts) == 40
    assert max(part.column("text").nbytes for part in parts) <= 600_000


def test_a_word_is_encoded_once_whatever_marks_surround_it(library, monkeypatch):
    encoded = []
    encode = token_files.LibraryPieces._encode_word
    monkeypatch.setattr(token_files.LibraryPieces, "_encode_word", lambda self, word: encoded.append(word) or encode(self, word), raising=False)
    token_files.library_encoder.cache_clear()
    texts = ["so harbour, harbour. harbour! (harbour", "one harbour; harbour? harbour,"]
    for text in texts:  # as in two tasks of one worker
        ids, _ = token_files.library_encoder(default_tokenizer()).encode(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoded.count(" harbour") == 1
    token_files.library_encoder.cache_clear()
