"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, each closed by an end token, run on in document order and are cut
into sequences of one length.  A file is an Arrow IPC file whose batches hold

- ``ids``: fixed-size list of token ids, as 16-bit integers if the vocabulary allows,
- ``mask``: fixed-size list of booleans, false where the file's last sequence is padded,
- ``ends``: the documents that end in the sequence, with the position after their end token.

Fixed-size lists have no offsets, so sequence ``i`` lies at a known place: a memory-mapped file
gives it without reading or copying the rest (``SequenceFile``).
"""

from __future__ import annotations

import os
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import MAX_PIECES, WORD_PATTERN, CachedEncoder, byte_characters, default_tokenizer, slices
from .storage import stored

SEQUENCES_PER_BATCH = 256
MANIFEST = "partition int, path string, tokens long"


class LibraryPieces:
    """Encodes pieces with the model of a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        #: Where a piece may end after a letter without cutting a special token.
        self.marks = "".join(set(string.punctuation + "\t\n\r") - set("".join(special)))
        self.size = self.tokenizer.get_vocab_size()
        self.word = regex.compile(WORD_PATTERN)
        self.characters = {b: c for c, b in byte_characters().items()}
        self.model, self.space = self.tokenizer.model, self.characters[0x20]
        # Most pieces are one plain word, which the caller remembers; these are the words of all others.
        self.known: dict[str, list[int]] = {}

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isprintable():
            characters = word.replace(" ", self.space)
        else:
            characters = word.encode().decode("latin-1").translate(self.characters)
        return [t.id for t in self.model.tokenize(characters)]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        known, words_of, special, out = self.known, self.word.findall, self.special.search, []
        if len(known) > MAX_PIECES:
            known.clear()
        any_special = special("".join(pieces))
        for piece in pieces:
            if any_special and special(piece):
                out.append(self.tokenizer.encode(piece, add_special_tokens=False).ids)
                continue
            if piece.isascii() and piece.removeprefix(" ").isalpha():
                out.append(self._encode_word(piece))
                continue
            ids = []
            for word in words_of(piece):
                if (found := known.get(word)) is None:
                    found = known[word] = self._encode_word(word)
                ids += found
            out.append(ids)
        return out


@cache
def library_encoder(path: str) -> CachedEncoder:
    """One per Python worker, so that a task knows the pieces that earlier ones encoded."""
    pieces = LibraryPieces(path)
    return CachedEncoder(pieces, marks=pieces.marks)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder given as a URI or local path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def _batches(tokens: Iterator[tuple[np.ndarray, np.ndarray, list]], length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches from runs of ids, the lengths of their documents and the documents' ids."""
    dtype = schema.field("ids").type.value_type.to_pandas_dtype()
    size = length * SEQUENCES_PER_BATCH
    ids, ends, docs = np.empty(0, dtype), np.empty(0, np.int64), []

    def batch(n: int, known: int) -> pa.RecordBatch:
        rows = -(-n // length)
        flat = np.zeros(rows * length, dtype)
        flat[:n] = ids[:n]
        row = (ends[:known] - 1) // length
        offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [pa.array(docs[:known], pa.int64()), pa.array(ends[:known] - row * length, pa.int32())], ["doc_id", "end"]
        )
        return pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(flat), length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < n), length),
                pa.ListArray.from_arrays(pa.array(offsets), entries),
            ],
            schema=schema,
        )

    for more, lengths, of in tokens:
        ends = np.concatenate([ends, len(ids) + np.cumsum(lengths)])
        ids = np.concatenate([ids, more.astype(dtype)])
        docs = docs + of
        while len(ids) > size:
            known = int(np.searchsorted(ends, size, side="right"))
            yield batch(size, known)
            ids, ends, docs = ids[size:], ends[known:] - size, docs[known:]
    if len(ids):
        yield batch(len(ids), len(ends))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, length: int = 2048
) -> DataFrame:
    """Encode ``doc_id, text`` into files under ``folder``; returns the manifest ``partition, path, tokens``.

    ``folder`` must be reachable from all executors.  Files follow each other by ascending
    ``doc_id`` (null first), one for each partition.  Null texts are empty and consist of their
    end token.  Every attempt at a file has its own name and the manifest lists the successful
    ones, so a repeated task does no harm.
    """
    spark = docs.sparkSession
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        cached = library_encoder(path)
        kind = pa.uint16() if max(cached.encode_pieces.size, end_id) <= 1 << 16 else pa.uint32()
        ends = pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))
        schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", ends)])
        written = 0

        def tokens() -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
            nonlocal written
            for batch in batches:
                for part in slices(batch, "text"):
                    ids, counts = cached.encode(part.column("text"))
                    written += len(ids) + len(counts)
                    yield np.insert(ids, np.cumsum(counts), end_id), counts + 1, part.column("doc_id").to_pylist()

        number = TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.arrow"
        store, base = open_folder(folder)
        first = next(made := _batches(tokens(), length, schema), None)
        if first is None:
            return
        store.create_dir(base)
        with store.open_output_stream(posixpath.join(base, name)) as out, pa.ipc.new_file(out, schema) as file:
            file.write_batch(first)
            for batch in made:
                file.write_batch(batch)
        row = [pa.array([number], pa.int32()), pa.array([posixpath.join(folder, name)]), pa.array([written], pa.int64())]
        yield pa.RecordBatch.from_arrays(row, ["partition", "path", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    return stored(ordered.sortWithinPartitions("doc_id").mapInArrow(run, MANIFEST), "token-manifest")


class SequenceFile:
    """Random access to the sequences of one file; only the touched pages of a local file are read."""

    def __init__(self, path: str):
        store, name = open_folder(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))
        batches = self.reader.num_record_batches
        self.per_batch = self.reader.get_batch(0).num_rows
        self.rows = self.per_batch * (batches - 1) + self.reader.get_batch(batches - 1).num_rows

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of sequence ``i`` as a view into the file, and its mask."""
        if not 0 <= i < self.rows:
            raise IndexError(i)
        batch, row = self.reader.get_batch(i // self.per_batch), i % self.per_batch
        return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def read_documents(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The documents found in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the end token, and
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, start in zip(files.column("path").to_pylist(), files.column("start").to_pylist()):
                reader = SequenceFile(path).reader
                crc = count = 0
                for b in range(reader.num_record_batches):
                    batch = reader.get_batch(b)
                    length = batch.schema.field("ids").type.list_size
                    ids = batch.column("ids").flatten().to_numpy()[: batch.column("mask").flatten().true_count].astype("<u4")
                    ends = batch.column("ends")
                    row = np.repeat(np.arange(batch.num_rows), ends.value_lengths().to_numpy(zero_copy_only=False))
                    found = ends.flatten()
                    stops = row * length + found.field("end").to_numpy()
                    at, out = 0, []
                    for stop in stops.tolist():
                        crc, count = zlib.crc32(ids[at:stop], crc), count + stop - at
                        out.append((start, count, crc))
                        start, at, crc, count = start + count, stop, 0, 0
                    crc, count = zlib.crc32(ids[at:], crc), count + len(ids) - at
                    columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                    yield pa.RecordBatch.from_arrays([found.field("doc_id"), *columns], names)

    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
