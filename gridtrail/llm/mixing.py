"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  A document's sampling key is ``u ** (1 / weight)``
for a pseudo-random ``u`` in (0, 1); taking documents by descending key draws them
with probability proportional to their weight.  Whole epochs of a source are taken
first; the rest of its budget goes to the documents with the largest keys.

Keys are cut into equal bins.  One small table holds the words of each source and
bin, so the running total over a whole source is the total of the bins before plus
a window inside one bin: no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .text import count_symbols, text_or_empty, words

KEY_BINS = 4096


def clean_weight(text: Column | str = "text") -> Column:
    """Sampling weight in (0, 1]: 1 for text without symbol characters, less the denser they are."""
    return 1 / (1 + 20 * count_symbols(text) / F.greatest(F.length(text_or_empty(text)), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Word budgets: ``source, source_size, target`` from rows ``source, source_size``.

    Sources by code point, null last, get ``weights`` in turn and split ``share`` times
    all words in proportion.  No target exceeds ``max_epochs`` times its source; the
    excess goes to the others by weight.  The result is ``min(cap, level * weight)``
    for one level, found with running sums over the sources ordered by cap per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("w", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    levels = capped.withColumn("level", level)
    reached = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))
    levels = levels.withColumn("level", F.max(reached).over(everything))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("w"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    sampling_weight: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, text, source``.  Returns ``doc_id, source, size, source_size,
    target, copies, taken``: the document's words, its source's words and budget, how many
    times the document is taken, and the words this yields.  The document at the edge of a
    budget is taken if that brings the total nearer to the target.

    Null texts have size 0.  Null sources form one source, ordered last.  Equal keys are
    ordered by ``doc_id`` and size; rows that repeat a document are drawn together.
    """
    weight = clean_weight("text") if sampling_weight is None else sampling_weight
    sized = stored(
        docs.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"), weight.alias("weight")), "mix"
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)

    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(2**53)
    keyed = sized.withColumn("key", F.pow(u, 1 / F.greatest(F.col("weight"), F.lit(1e-6))))
    keyed = keyed.withColumn("bin", F.least(F.floor((1 - F.col("key")) * KEY_BINS), F.lit(KEY_BINS - 1)))
    keyed = keyed.withColumn("origin", F.struct("source"))
    bins = keyed.groupBy("origin", "bin").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("origin").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before_bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    bins = bins.join(targets.select(F.struct("source").alias("origin"), "source_size", "target"), "origin").drop("words")

    inside = Window.partitionBy("origin", "bin").orderBy(F.desc("key"), "doc_id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = keyed.withColumn("running", running).join(bins, ["origin", "bin"]).withColumn("epochs", epochs)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    extra = F.col("before_bin") + F.col("running") - F.col("size") / 2 <= rest
    copies = (F.col("epochs") + F.when((F.col("epochs") < max_epochs) & extra, 1).otherwise(0)).cast("int")
    return placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes its document; ``options`` are those of ``mix``."""
    copies = mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    columns = [docs[f"`{c}`"] for c in docs.columns]
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]))
    repeated = taken.select(F.struct(*columns).alias("row"), F.explode(F.array_repeat(F.lit(1), copies["copies"])))
    return repeated.select("row.*")
