"""Quality rules: repetition limits, and how far a text's histograms lie from its language's.

Two histograms describe a text: its characters by class, and its words by the common words of
its language.  The references are the same histograms over all documents of the language.  The
Jensen-Shannon distance (0 equal, 1 disjoint) between text and reference is high for tables,
shouting, symbol noise and word salad.  Texts too short for a histogram are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import SPACES, count_symbols, let, text_or_empty, words

COMMON_WORDS = 24
WINDOW = 5


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words lie in ``window``-word runs that occur twice or more, from an array of word hashes."""

    def covered(runs: Column) -> Column:
        by_run = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
            return F.transform(s, lambda e, j: F.when(same(e, j - 1) | same(e, j + 1), e["i"]))

        def total(p: Column) -> Column:
            return F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))),
                F.lit(0), lambda a, b: a + b,
            )

        return let(by_run, lambda s: let(F.sort_array(F.array_compact(starts(s))), total))

    def runs(h: Column) -> Column:
        parts = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)])
        return F.transform(F.sequence(F.lit(0), F.size(h) - window), parts)

    def count(h: Column) -> Column:
        # Most texts repeat no run, which a set of hashes shows without sorting.
        some = let(runs(h), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
        return F.when(F.size(h) < window, 0).otherwise(some)

    return let(hashes, count).cast("long")


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two arrays of counts; null if either is all zero."""

    def shares(c: Column) -> Column:
        total = F.aggregate(c, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda t: F.transform(c, lambda x: x / F.nullif(t, F.lit(0.0))))

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(shares(counts), shares(reference), lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """``lang, common``: hashes of each language's most frequent words of letters, counted over all texts."""
    each = docs.select("lang", F.explode(words("text")).alias("word"))
    tops = each.groupBy("lang").agg(F.expr(f"approx_top_k(word, {4 * most}, 10000)").alias("top"))
    letters = F.filter(F.col("top.item"), lambda w: w.rlike(r"^\p{L}+$"))
    return tops.select("lang", F.transform(F.slice(letters, 1, most), lambda w: F.xxhash64(w)).alias("common"))


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Counts of every document (``doc_id, text, lang``) and its histograms ``classes`` and ``commons``."""
    text = text_or_empty("text")
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(h: Column) -> Column:
        # Most of the common words are absent from a short text; only the others are counted.
        number = lambda present, c: F.when(F.array_contains(present, c), F.size(h) - F.size(F.array_remove(h, c))).otherwise(0)
        common = F.coalesce("common", F.array().cast("array<bigint>"))
        counts = let(F.array_intersect(common, h), lambda present: F.transform(common, lambda c: number(present, c)))
        return F.struct(F.size(h).cast("long").alias("n_words"), repeated_words(h).alias("n_repeat_words"), counts.alias("counts"))

    # One row for each language, with a few numbers: small at any size of the corpus.
    known = docs.join(F.broadcast(common.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")), "left")
    counted = known.select(
        "doc_id",
        "lang",
        let(F.transform(words("text"), lambda w: F.xxhash64(w)), of_words).alias("w"),
        left(SPACES).alias("word_chars"),
        count_symbols("text").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        left(r"\P{Lu}+").alias("upper"),
        left(r"\P{Nd}+").alias("digits"),
        left(r"""[^.,;:!?'"()-]+""").alias("marks"),
    )
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("upper") - F.col("digits") - F.col("marks")
    commons = F.concat("w.counts", F.array(F.col("w.n_words") - F.aggregate("w.counts", F.lit(0), lambda a, b: a + b)))
    return counted.select(
        "doc_id", "lang", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.array("upper", "digits", "marks", "n_symbols", rest).cast("array<double>").alias("classes"),
        commons.cast("array<double>").alias("commons"),
    )


def judge(
    docs: DataFrame,
    max_class_distance: float = 0.35,
    max_common_part: float = 0.9,
    min_words: int = 50,
    min_reference_words: int = 5_000,
) -> DataFrame:
    """The counts of every document, whether they fail the base rules, and the verdict ``kept``.

    ``docs`` has ``doc_id, text, lang``.  The base rules refuse texts of under 10 words and
    those with over a fifth of their words in repeated runs.  Texts of ``min_words`` or more are
    also refused when a distance exceeds its limit, if the reference of their language holds
    ``min_reference_words``.  The limit for common words is ``max_common_part`` of the distance that
    a text without any of them has, which depends on how common they are in the language.  Null texts have no words; documents without a language share a
    reference of their own; repeated rows are judged alike.
    """
    docs = docs.select("doc_id", "text", "lang")
    measured = stored(measure(docs, common_words(docs)), "quality")
    sums = lambda name, n: F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(n)])
    reference = measured.groupBy("lang").agg(
        F.sum("n_words").alias("reference_words"),
        sums("classes", 5).alias("class_reference"),
        sums("commons", COMMON_WORDS + 1).alias("common_reference"),
        F.max(F.size("commons")).alias("bins"),
    )
    # All words of a text without common words fall into the last bin.
    used = F.slice("common_reference", F.lit(1), F.col("bins"))
    none = F.transform(used, lambda x, i: F.when(i == F.col("bins") - 1, 1.0).otherwise(0.0))
    reference = reference.withColumn("common_limit", max_common_part * js_distance(none, used))
    known = measured.join(F.broadcast(reference.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")), "left")
    size = F.size("commons")
    judged = known.withColumn("class_distance", js_distance(F.col("classes"), F.col("class_reference"))).withColumn(
        "common_distance", js_distance(F.col("commons"), F.slice("common_reference", F.lit(1), size))
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judgeable = (F.col("n_words") >= min_words) & (F.col("reference_words") >= min_reference_words)
    far = (F.col("class_distance") > max_class_distance) | (F.col("common_distance") > F.col("common_limit"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~(judgeable & F.coalesce(far, F.lit(False)))).alias("kept"),
        "class_distance", "common_distance",
    )
