"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

The features are densities of insulting words and of insulting beginnings of words, how many
insults stand near a word that addresses the reader, and the rates of capitals, punctuation,
exclamation marks and disguised words (``id*ot``, ``1diot``).  The insults are learned from
labelled texts, and the scores are calibrated by isotonic regression on texts that the trees
haven't seen.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pieces import slices
from .storage import stored

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"\w*[a-z][*@$!013457]+[a-z]\w*|\b[013457][a-z]{3,}")
#: Letters that digits and signs stand for in disguised words.
FOLD = str.maketrans("013457@$!", "oleastasi")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tus usted ustedes".split()
)
NEAR_WORDS = 6
BEGINNING = 5
CAPITALS, MARKS = string.ascii_uppercase.encode(), string.punctuation.encode()


def text_features(text: str, words: frozenset[str], beginnings: frozenset[str]) -> list[float]:
    """The dense features of one text; ``words`` and ``beginnings`` are the learned insults."""
    raw, lower = text.encode(), text.lower()
    found = WORD.findall(lower)
    n, size = max(len(found), 1), max(len(raw), 1)
    insults = [i for i, w in enumerate(found) if w in words]
    addressed = sum(not SECOND_PERSON.isdisjoint(found[max(i - NEAR_WORDS, 0) : i + NEAR_WORDS + 1]) for i in insults)
    begun = sum(w[:BEGINNING] in beginnings for w in found)
    disguised = DISGUISED.findall(lower)
    hidden = sum(w.translate(FOLD) in words or w.replace("*", "") in words for w in disguised)
    return [
        float(len(insults)), len(insults) / n, float(begun), begun / n, addressed / n, hidden / n, len(disguised) / n,
        1 - len(raw.translate(None, CAPITALS)) / size, 1 - len(raw.translate(None, MARKS)) / size, raw.count(b"!") / size,
    ]


def add_features(docs: DataFrame, words: frozenset[str], beginnings: frozenset[str]) -> DataFrame:
    """``docs`` without its ``text``, with the vector ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = [text_features(t or "", words, beginnings) for t in part.column("text").to_pylist()]
                columns = {n: c for n, c in zip(part.schema.names, part.columns) if n != "text"}
                columns["features"] = pa.array(values, pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


@dataclass
class ToxicityModel:
    """What ``train`` learned; without both kinds of labels only ``share``, the share of toxic ones."""

    words: frozenset[str]
    beginnings: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _insults(texts: DataFrame, term: Column, least: int, odds: float, most: int) -> list[frozenset[str]]:
    """Telling terms of the texts outside half 0, of those outside half 1, and of all.

    A term counts if it stands in ``least`` toxic texts or more, and a hundredth of them, and is
    ``odds`` times likelier there than in clean ones; the ``most`` telling are taken.
    """
    halves = {(r.half, r.toxic): r["count"] for r in texts.groupBy("half", "toxic").count().collect()}
    each = texts.select("half", "toxic", F.explode(F.array_distinct(term)).alias("term")).where("term <> ''")
    number = lambda half, toxic: F.sum(((F.col("half") == half) & (F.col("toxic") == toxic)).cast("long"))
    counts = each.groupBy("term").agg(*[number(h, t).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)])
    counts = stored(counts.where(F.col("n01") + F.col("n11") >= least), "terms")
    found = []
    for used in ((1,), (0,), (0, 1)):
        clean, toxic = (sum(F.col(f"n{h}{t}") for h in used) for t in (0, 1))
        all_clean, all_toxic = (sum(halves.get((h, t), 0) for h in used) + 1.0 for t in (0, 1))
        ratio = ((toxic + 0.5) / all_toxic) / ((clean + 0.5) / all_clean)
        top = counts.where((toxic >= max(least, all_toxic / 100)) & (ratio >= odds)).orderBy(F.desc(ratio), "term").limit(most)
        found.append(frozenset(r.term for r in top.collect()))
    return found


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, most_insults: int = 2_000, seed: int = 7) -> ToxicityModel:
    """A model learned from ``docs`` (``doc_id, text``) and at most about ``most_labels`` rows of ``labels`` (``doc_id, toxic``).

    Labels are drawn by a hash of their ``doc_id``; null labels and equal texts with the same label
    are left out.  The features of each half of the texts use the insults of the other half, so they
    look like those of new texts.  Two thirds of the texts train the trees, the rest the calibration.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_labels / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The drawn labels are bounded by a parameter, so the texts need no shuffle.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text IS NOT NULL")
    part = lambda parts: F.pmod(F.xxhash64(F.lit(seed + parts), "text"), F.lit(parts)).cast("int")
    texts = texts.select("text", "toxic", part(2).alias("half"), part(3).alias("third")).dropDuplicates(["text", "toxic"])
    texts = stored(texts, "labelled")

    words = F.split(F.lower("text"), r"\P{L}+")
    beginnings = F.transform(F.filter(words, lambda w: F.length(w) > BEGINNING), lambda w: F.substring(w, 1, BEGINNING))
    insults = list(zip(_insults(texts, words, 3, 15, most_insults), _insults(texts, beginnings, 5, 15, most_insults)))
    model = ToxicityModel(*insults[2], float(texts.agg(F.avg("toxic")).first()[0] or 0))
    seen = [add_features(texts.where(F.col("half") == half), *insults[half]) for half in (0, 1)]
    seen = stored(seen[0].union(seen[1]).withColumn("label", F.col("toxic").cast("double")), "features")
    growing, calibrating = seen.where("third < 2"), seen.where("third = 2")
    kinds = lambda rows: rows.select("label").distinct().count()
    if kinds(growing) < 2 or kinds(calibrating) < 1:
        return model
    model.trees = GBTClassifier(maxIter=16, maxDepth=3, stepSize=0.3, seed=seed, minInstancesPerNode=3).fit(growing.coalesce(8))
    raw = model.trees.transform(calibrating).withColumn("raw", vector_to_array("probability")[1])
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw.select("raw", "label"))
    return model


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``rows`` (``text`` and one more column) with the score in place of the text."""
    scored = add_features(rows, model.words, model.beginnings)
    if model.trees is None or model.calibration is None:
        scored = scored.withColumn("score", F.lit(model.share))
    else:
        raw = model.trees.transform(scored).withColumn("raw", vector_to_array("probability")[1])
        scored = model.calibration.transform(raw)
    value = F.least(F.greatest(F.coalesce("score", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return scored.select(*[c for c in rows.columns if c != "text"], value.alias("score"))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the estimated probability that the text is toxic, ``predicted`` is 1 from 0.5 on.
    Null texts are scored as empty ones.
    """
    scored = _scored(docs.select("doc_id", "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return _scored(rows, model).where("score < 0.5").select("row.*")
