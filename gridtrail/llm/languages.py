"""Language of every word in texts that may switch languages, by a linear-chain random field.

A word's evidence is the sum of learned weights of its letter trigrams, its beginning and ending,
and the word itself where the training texts know it.  Learned transitions say how likely the next
word stays in the language.  Forward-backward gives each word's probability of every language,
given the whole text; a document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pieces import slices
from .shingles import BASE, BASE_INVERSE, LETTERS, mix, powers, text_bytes

FEATURES = 1 << 16
LETTER = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


@dataclass
class LetterRuns:
    """The words (runs of letters) of many texts, with the numbers of their features."""

    text: np.ndarray  # number of the word's text
    start: np.ndarray  # place in the text, in characters
    end: np.ndarray
    trigrams: np.ndarray  # one for each byte of a word, with its neighbours inside the word
    first: np.ndarray  # where each word's trigrams begin
    whole: np.ndarray  # a row for each word: the word, its beginning, its ending


def scan_letters(texts: pa.Array) -> LetterRuns:
    data, offsets = text_bytes(pc.utf8_lower(texts))
    inside = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    at, length = np.flatnonzero(inside), end - start
    first = np.cumsum(length) - length
    opens, closes = np.zeros(len(at), bool), np.zeros(len(at), bool)
    opens[first] = closes[first + length - 1] = True
    letters = data[at].astype(np.uint32)
    before = np.where(opens, 0, np.roll(letters, 1))
    after = np.where(closes, 0, np.roll(letters, -1))
    trigrams = ((before << 16 | letters << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)

    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * powers(BASE, len(data)), dtype=np.uint64)])
    back = powers(BASE_INVERSE, len(data) + 1)
    feature = lambda a, b: (mix((sums[b] - sums[a]) * back[a]) >> np.uint64(48)).astype(np.int64)
    whole = [feature(start, end), feature(start, np.minimum(start + 4, end)), feature(np.maximum(end - 4, start), end)]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.searchsorted(offsets, start, side="right") - 1
    base = characters[offsets][text]
    return LetterRuns(
        text, characters[start] - base, characters[end] - base, trigrams.astype(np.int64), first,
        np.stack(whole, axis=1) + FEATURES * np.arange(3),
    )


def forward_backward(
    evidence: np.ndarray, opens: np.ndarray, start: np.ndarray, move: np.ndarray, width: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward vectors of every word, for many chains laid one after another.

    ``evidence`` holds a positive factor for each word and label, ``opens`` marks the first word of
    each chain.  The words are cut into columns of ``width``.  The product of a column's transition
    matrices carries a vector across it, so only the columns run one by one; inside them all
    columns advance together, and a chain may span any number of them.
    """
    n, labels = evidence.shape
    columns = -(-n // width)
    e = np.ones((columns * width, labels), evidence.dtype)
    e[:n] = evidence
    fresh = np.ones(columns * width, bool)
    fresh[:n] = opens
    e, fresh = e.reshape(columns, width, labels), fresh.reshape(columns, width)

    def step(v: np.ndarray, t: int) -> np.ndarray:
        """Row vectors ``v`` (any number for each column) carried over word ``t``."""
        v = np.where(fresh[:, t, None, None], v.sum(axis=2, keepdims=True) * start, v @ move) * e[:, None, t]
        return v / v.max(axis=(1, 2), keepdims=True)

    across = np.broadcast_to(np.eye(labels, dtype=e.dtype), (columns, labels, labels))
    for t in range(width):
        across = step(across, t)
    inward, outward = np.ones((2, columns, 1, labels), e.dtype)
    for c in range(1, columns):
        v = inward[c - 1] @ across[c - 1]
        inward[c] = v / v.max()
        v = across[columns - c] @ outward[columns - c, 0]
        outward[columns - c - 1, 0] = v / v.max()
    forward, backward = np.empty((2, columns, width, labels), e.dtype)
    for t in range(width):
        inward = step(inward, t)
        forward[:, t] = inward[:, 0]
    v = outward[:, 0]
    for t in reversed(range(width)):
        backward[:, t] = v
        v = np.where(fresh[:, t, None], 1, (v * e[:, t]) @ move.T)
        v = v / v.max(axis=1, keepdims=True)
    return forward.reshape(-1, labels)[:n], backward.reshape(-1, labels)[:n]


class LanguageField:
    """Weights of the random field: ``trigrams`` and ``whole`` by feature and language, ``start`` and ``move``."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.trigrams, self.whole = np.zeros((FEATURES, n), np.float32), np.zeros((3 * FEATURES, n), np.float32)
        self.start, self.move = np.zeros(n, np.float32), np.zeros((n, n), np.float32)

    def evidence(self, words: LetterRuns) -> np.ndarray:
        score = np.add.reduceat(self.trigrams[words.trigrams], words.first) + self.whole[words.whole].sum(axis=1)
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))

    def probabilities(self, words: LetterRuns, opens: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each word's probability of every language, and the parts that training needs."""
        evidence = self.evidence(words)
        start = np.exp(self.start - self.start.max())
        move = np.exp(self.move - self.move.max())
        forward, backward = forward_backward(evidence, opens, start, move)
        p = forward * backward
        return p / p.sum(axis=1, keepdims=True), (evidence, forward, backward, move)

    def fit(self, words: LetterRuns, labels: np.ndarray, opens: np.ndarray, rounds: int = 25, rate: float = 0.3) -> None:
        """Maximises the likelihood of ``labels`` by adaptive gradient steps."""
        n = len(self.languages)
        gold = np.eye(n, dtype=np.float32)[labels]
        owner = np.repeat(np.arange(len(labels)), np.diff(words.first, append=len(words.trigrams)))
        inner = np.flatnonzero(~opens[1:]) + 1
        seen = np.zeros((n, n))
        np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
        weights = [self.trigrams, self.whole, self.start, self.move]
        history = [np.full_like(w, 1e-6) for w in weights]
        for _ in range(rounds):
            p, (evidence, forward, backward, move) = self.probabilities(words, opens)
            miss = gold - p
            pair = forward[inner - 1][:, :, None] * move * (evidence[inner] * backward[inner])[:, None]
            expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            by_feature = lambda ids, of, size: np.stack([np.bincount(ids, miss[of, k], size) for k in range(n)], axis=1)
            each = np.repeat(np.arange(len(labels)), 3)
            slopes = [
                by_feature(words.trigrams, owner, FEATURES), by_feature(words.whole.ravel(), each, 3 * FEATURES),
                miss[opens].sum(axis=0), seen - expected,
            ]
            for w, h, slope in zip(weights, history, slopes):
                slope = slope - 0.01 * w
                h += slope**2
                w += rate * slope / np.sqrt(h)


def train(docs: DataFrame, per_language: int = 80, excerpt: int = 16_384, seed: int = 3) -> LanguageField:
    """A field learned from ``text, lang`` of at most ``per_language`` documents of each language.

    They are drawn by a hash of the text.  Of a longer text, ``excerpt`` characters from a place set
    by that hash are learned, so the training rows are bounded however long texts are.  Their words
    are spliced into chains that change language every few words, as code-switched text does.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    keyed = usable.select("lang", F.xxhash64(F.lit(seed), "text").alias("draw")).distinct()
    drawn = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    drawn = F.broadcast(drawn.where(F.col("rank") <= per_language).select("lang", "draw"))
    texts = usable.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("draw"))
    begin = F.pmod("draw", F.greatest(F.char_length("text") - excerpt, F.lit(0)) + 1) + 1
    learned = texts.join(drawn, ["lang", "draw"]).withColumn("text", F.substring("text", begin.cast("int"), F.lit(excerpt)))
    rows = learned.dropDuplicates(["lang", "draw"]).orderBy("lang", "draw").toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    field = LanguageField(languages)
    words = scan_letters(rows.column("text").combine_chunks()) if languages else None
    if words is None or not len(words.first):
        return LanguageField([])
    of_text = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
    rng = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(words.text, prepend=-1)), np.cumsum(rng.integers(4, 40, len(words.first)))]))
    cuts = cuts[cuts < len(words.first)]
    order = rng.permutation(len(cuts))
    ends = np.append(cuts[1:], len(words.first))
    take = np.concatenate([np.arange(cuts[i], ends[i]) for i in order])
    sizes = (ends - cuts)[order]
    opens = np.zeros(len(take), bool)
    opens[(np.cumsum(sizes) - sizes)[::8]] = True
    length = np.diff(words.first, append=len(words.trigrams))[take]
    first = np.cumsum(length) - length
    letters = np.repeat(words.first[take] - first, length) + np.arange(length.sum())
    spliced = LetterRuns(words.text[take], words.start[take], words.end[take], words.trigrams[letters], first, words.whole[take])
    field.fit(spliced, of_text[words.text[take]], opens)
    return field


def label_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the share of the words' probability that ``lang_pred`` holds.  ``spans`` lists the
    runs of words in one language with their places in characters.  A text without a letter, null
    included, is ``und`` with score 0 and no spans, as is every text if the field knows no language.
    """
    schema = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    names = pa.array([*field.languages, "und"])

    def label(part: pa.RecordBatch) -> list[pa.Array]:
        texts = pc.fill_null(part.column("text"), "")
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        words = scan_letters(texts)
        n, unknown = part.num_rows, len(field.languages)
        best, score = np.full(n, unknown), np.zeros(n)
        runs, at = np.empty(0, np.int64), np.empty(0, np.int64)
        if unknown and len(words.first):
            p, _ = field.probabilities(words, np.diff(words.text, prepend=-1) != 0)
            total = np.stack([np.bincount(words.text, p[:, k], n) for k in range(unknown)], axis=1)
            some = (total.sum(axis=1) > 0) & lettered
            best[some] = total[some].argmax(axis=1)
            score[some] = np.minimum(total[some].max(axis=1) / total[some].sum(axis=1), 1)
            word = p.argmax(axis=1)
            runs = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
            last = np.append(runs[1:], len(word)) - 1
            real = lettered[words.text[runs]]
            runs, last = runs[real], last[real]
            at = words.text[runs]
            values = [pa.array(x.astype(np.int32)) for x in (words.start[runs], words.end[last])]
            spans = pa.StructArray.from_arrays([*values, names.take(pa.array(word[runs]))], fields=list(span))
        else:
            spans = pa.array([], span)
        offsets = np.searchsorted(at, np.arange(n + 1)).astype(np.int32)
        return [names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *label(part)], ["doc_id", "lang_pred", "score", "spans"])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, {schema}")
