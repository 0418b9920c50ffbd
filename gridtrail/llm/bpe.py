"""Byte-pair encoding by proposal and check, and decoding.

Merging a word pair by pair is slow.  Greedy longest match over the vocabulary is fast and
mostly right, and a proposal can be verified: a token sequence is the encoding of its word
exactly when every two neighbours are compatible, that is, when no merge across their
boundary would have come before the merges that built them.  All words of a batch are
proposed and checked together with numpy; only those that fail are merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .pieces import WORD_PATTERN, CachedEncoder, default_tokenizer, read_vocabulary, slices, token_bytes
from .shingles import BASE, BASE_INVERSE, powers

NEVER = np.iinfo(np.int64).max
#: Text encoded at once.  The numbers and strings made of it take many times its size.
ENCODED_AT_ONCE = 500_000


class SortedTable:
    """Integer keys to values; -1 (or ``default``) where a key is absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int = -1):
        order = np.argsort(keys)
        self.keys, self.values, self.default = keys[order], values[order], default

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


class SpeculativeBpe:
    """Encoder of words for one vocabulary, in which every merge makes a token of its own."""

    def __init__(self, path: str):
        content = read_vocabulary(path)
        vocab, self.special = content["vocab"], content["special"]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            if token not in self.special:
                self.bytes_of[i] = token_bytes(token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.token_bytes = pa.array(self.bytes_of, pa.large_binary())
        self.byte_ids = np.zeros(256, np.int64)
        for i, b in enumerate(self.bytes_of):
            if len(b) == 1:
                self.byte_ids[b[0]] = i
        self.ranks = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(content["merges"])}
        if len({made for _, made in self.ranks.values()}) != len(self.ranks):
            raise ValueError(f"{path}: two merges make the same token")
        pairs = np.array([a * self.size + b for a, b in self.ranks], np.int64)
        self.pair_ranks = SortedTable(pairs, np.arange(len(pairs)), default=NEVER)
        self.made = np.array([made for _, made in self.ranks.values()], np.int64)
        self.rights, self.lefts = self._edges(1), self._edges(0)

        ordinary = {b: i for i, b in enumerate(self.bytes_of) if b and b.decode("utf-8", "replace") not in self.special}
        self.letters = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for b, i in ordinary.items():
            by_length.setdefault(len(b), []).append((self._hash(b), i))
        self.by_length = {
            n: SortedTable(np.array([h for h, _ in x], np.uint64), np.array([i for _, i in x], np.int64))
            for n, x in sorted(by_length.items(), reverse=True)
        }
        self.word = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _edges(self, side: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth, the parts along one edge of each token (-1: none) and the rank of the merge that uses them up."""
        part, made_at = np.full(self.size, -1), np.full(self.size, NEVER)
        for pair, (rank, made) in self.ranks.items():
            part[made], made_at[made] = pair[side], rank
        node, until = np.arange(self.size), np.full(self.size, NEVER)
        levels = []
        while (node >= 0).any():
            levels.append((node, until))
            until = np.where(node >= 0, made_at[node], NEVER)
            node = np.where(node >= 0, part[node], -1)
        return levels

    def _hash(self, b: bytes) -> int:
        return int((self.letters[np.frombuffer(b, np.uint8)] * powers(BASE, len(b))).sum(dtype=np.uint64))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours can stand side by side in an encoding.

        A merge of ``u`` (on the right edge of the left token) with ``v`` (on the left edge of
        the right one) would have come first if its rank is below that of the merge that used
        up ``u`` and at most that of the merge that used up ``v``: equal merges run left to right.
        """
        good = np.ones(len(left), bool)
        for u_of, u_until in self.rights:
            a = np.flatnonzero(good & (u_of[left] >= 0))
            if not len(a):
                break
            for v_of, v_until in self.lefts:
                a = a[(v_of[right[a]] >= 0) & good[a]]
                if not len(a):
                    break
                x, y = left[a], right[a]
                rank = self.pair_ranks.get(u_of[x] * self.size + v_of[y])
                good[a[(rank < u_until[x]) & (rank <= v_until[y]) & (rank != NEVER)]] = False
        return good

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match: the tokens of all words one after another, and their words' numbers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        at = ends - np.diff(ends, prepend=0)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.letters[data] * powers(BASE, len(data)), dtype=np.uint64)])
        back = powers(BASE_INVERSE, len(data) + 1)
        tokens, owners, starts = [], [], []
        active = np.flatnonzero(at < ends)
        while len(active):
            open_, pos = active, at[active]
            for n, table in self.by_length.items():
                fits = np.flatnonzero(pos + n <= ends[open_])
                if not len(fits):
                    continue
                p = pos[fits]
                token = table.get((sums[p + n] - sums[p]) * back[p])
                hit = token >= 0
                w = open_[fits[hit]]
                tokens.append(token[hit])
                owners.append(w)
                starts.append(p[hit])
                at[w] += n
                rest = np.ones(len(open_), bool)
                rest[fits[hit]] = False
                open_, pos = open_[rest], pos[rest]
                if not len(open_):
                    break
            active = active[at[active] < ends[active]]
        if not tokens:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        order = np.argsort(np.concatenate(starts))
        return np.concatenate(tokens)[order], np.concatenate(owners)[order]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The encodings by their definition: the earliest merge first, leftmost among equals.

        Every round applies each word's earliest merge wherever it fits.  Returns the tokens
        of all words one after another, and their words' numbers.
        """
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owners = np.repeat(np.arange(len(words)), [len(w) for w in words])

        def rank_at(i: np.ndarray) -> np.ndarray:
            j = np.minimum(i + 1, len(tokens) - 1)
            return np.where((j > i) & (owners[i] == owners[j]), self.pair_ranks.get(tokens[i] * self.size + tokens[j]), NEVER)

        ranks = rank_at(np.arange(len(tokens)))
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            if (over := best == NEVER).any():
                done.append((tokens[over], owners[over]))
                tokens, owners, ranks, best = tokens[~over], owners[~over], ranks[~over], best[~over]
            at = np.flatnonzero(ranks == best)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # of overlapping pairs, every second one
            tokens[at] = self.made[ranks[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            tokens, owners, ranks = tokens[keep], owners[keep], ranks[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = rank_at(changed)
        if not done:
            return tokens, owners
        merged, of = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(of, kind="stable")
        return merged[order], of[order]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        tokens, owners = self.propose(words)
        beside = np.flatnonzero(owners[1:] == owners[:-1])
        pairs, inverse = np.unique(tokens[beside] * self.size + tokens[beside + 1], return_inverse=True)
        failed = beside[~self.compatible(pairs // self.size, pairs % self.size)[inverse]]
        out = _cut(tokens, owners, len(words))
        wrong = np.unique(owners[failed]).tolist()
        for w, right in zip(wrong, _cut(*self.merge([words[w] for w in wrong]), len(wrong))):
            out[w] = right
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        numbers: dict[str, int] = {}
        plans: list[list[int]] = []
        for piece in pieces:
            if self.specials and self.specials.search(piece):
                plan = []
                for part in self.specials.split(piece):
                    if part in self.special:
                        plan.append(-1 - self.special[part])
                    else:
                        plan += [numbers.setdefault(w, len(numbers)) for w in self.word.findall(part)]
            else:
                plan = [numbers.setdefault(w, len(numbers)) for w in self.word.findall(piece)]
            plans.append(plan)
        encoded = self.encode_words([w.encode() for w in numbers])
        return [
            encoded[plan[0]] if len(plan) == 1 and plan[0] >= 0
            else [t for w in plan for t in (encoded[w] if w >= 0 else [-1 - w])]
            for plan in plans
        ]

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of every list of token ids; a null list has none."""
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        _, offsets, data = self.token_bytes.take(lists.values).buffers()
        if not data:
            return [""] * len(lists)
        ends, data = np.frombuffer(offsets, np.int64)[lists.offsets.to_numpy()].tolist(), memoryview(data)
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


def _cut(tokens: np.ndarray, owners: np.ndarray, words: int) -> list[list[int]]:
    cuts, flat = np.searchsorted(owners, np.arange(words + 1)).tolist(), tokens.tolist()
    return [flat[a:b] for a, b in zip(cuts, cuts[1:])]


@cache
def encoder(path: str) -> SpeculativeBpe:
    """One per Python worker."""
    return SpeculativeBpe(path)


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``into``, which replaces any of that name.

    ``tokenizer`` is the path of a byte-level vocabulary file that executors can read.  Its
    special tokens are recognised in the text.  Null and empty texts have no tokens.
    """
    path, docs = tokenizer or default_tokenizer(), docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = CachedEncoder(encoder(path).encode_pieces)
        for batch in batches:
            for part in slices(batch, text, ENCODED_AT_ONCE):
                ids, counts = cached.encode(part.column(text))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, tokenizer: str | None = None, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``tokens``, special tokens included, in the column ``into``, which replaces any of that name.

    Bytes that are not valid UTF-8 become U+FFFD.  Null stands for no tokens and gives an empty text.
    """
    path, docs = tokenizer or default_tokenizer(), docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = encoder(path).decode
        for batch in batches:
            texts = pa.array(text_of(batch.column(tokens)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())]))
