"""Mixing, URL filtering and quality rules on small rows with known results."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gridtrail.llm import divergence, mixing, queries, url_reputation

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, source=lambda i: "s", lang="en"):
    return spark.createDataFrame([(i, t, lang, source(i), None) for i, t in enumerate(texts)], DOCS)


def water_fill(sizes, weights, share, most):
    """Targets by sharing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while free:
        level = rest / sum(w[s] for s in free)
        full = {s for s in free if level * w[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * w[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        rest, free = rest - sum(target[s] for s in full), free - full
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    names = ["b", "a", None, "é", "c", "B"]
    # One source holds most of the rows; some texts are null or empty.
    source = [names[0] if rng.random() < 0.5 else rng.choice(names) for _ in range(3000)]
    texts = [None if i % 97 == 0 else " ".join("w" * rng.randint(0, 40)) for i in range(3000)]
    docs = docs_of(spark, texts, source.__getitem__)
    rows = mixing.mix(docs).collect()
    sizes, taken = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = water_fill(sizes, (5, 2, 1), 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    for s in names:
        assert abs(taken[s] - target[s]) <= 20
    assert sorted(rows, key=str) == sorted(mixing.mix(docs).collect(), key=str)


def test_mix_prefers_heavy_documents(spark):
    docs = docs_of(spark, ["a b c d"] * 2000)
    heavy = F.when(F.length("text") > 0, F.lit(1.0))
    light = mixing.mix(docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lit("#### b c d")).otherwise("a b c d")), share=0.5)
    counts = {r["even"]: r["n"] for r in light.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert counts[False] > 1.5 * counts[True]
    assert mixing.mix(docs, share=0.5, sampling_weight=heavy).agg(F.sum("taken")).first()[0] == pytest.approx(4000, abs=4)


def test_take_mix_repeats_rows_and_accepts_odd_columns(spark):
    docs = docs_of(spark, ["a b", None, "c d e", "f"]).withColumn("copies", F.lit("mine")).withColumn("size", F.lit(1))
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.where("copies <> 'mine'").isEmpty()
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_url_parts_and_rules(spark):
    urls = [
        "https://A.Example.ORG/en/12?x=/es/", "http://example.org/es/#top", "ftp://x.com/fr/a", "http://com/de/", None, "no scheme",
        "http://notexample.org/en/1", "x://host?q", "a://b://c/d", "http://ÄX.com#f", "//example.org/es/",
    ]
    pages = spark.createDataFrame([(i, u, "<p>text</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {
        r.page_id: (r.host, r.path, r.rule, r.verdict)
        for r in url_reputation.filter_urls(pages, queries.URL_RULES, url_reputation.symbol_outcome("html")).collect()
    }
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/es/", "example.org/es/", "block"),
        2: ("x.com", "/fr/a", "com/fr/", "allow"), 3: ("com", "/de/", "com/de/", "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("notexample.org", "/en/1", "org/", "allow"), 7: ("host", "", None, "allow"),
        8: ("b:", "//c/d", None, "allow"), 9: ("Äx.com", "", None, "allow"), 10: ("", "", None, "allow"),
    }


def test_reputation_shrinks_small_hosts(spark):
    rows = [("spam.bad.net", 1)] * 60 + [("new.bad.net", None)] + [("one.bad.net", 1)]
    rows += [(f"h{i}.good.org", 0) for i in range(50) for _ in range(20)] + [("unlucky.good.org", 1)]
    got = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["spam.bad.net"].bad_rate_low > 0.5 > got["unlucky.good.org"].bad_rate_low
    assert got["new.bad.net"].bad_rate > got["unlucky.good.org"].bad_rate > got["h1.good.org"].bad_rate
    assert got["new.bad.net"].pages == 0


def test_bad_hosts_are_blocked_by_their_pages(spark):
    """Made-up sites: one of noise, one named after its trade, good ones, and a good one with one bad page."""
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(120))
    rows = [("http://www.noise.co.uk/a", "<p>| # | $ |</p>" * 9)] * 30 + [("https://m.casino-win.com/b", prose())] * 30
    rows += [("http://echo.net/", "buy this now " * 50)] * 30
    good = [f"http://h{i}.{site}/" for i in range(9) for site in ("good.org", "other.co.uk", "essex.com")]
    rows += [(url, prose()) for url in good for _ in range(20)] + [(good[0], "# # #"), ("http://new.com/", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = url_reputation.filter_urls(pages, [], url_reputation.page_outcome("url", "html"))
    blocked = {r.host for r in got.where("verdict = 'block'").select("host").distinct().collect()}
    assert blocked == {"www.noise.co.uk", "m.casino-win.com", "echo.net"}
    assert got.count() == len(rows)


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_their_definition(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 400, "one\none\n one\none \n\n", "é\x0b# $5|\u00a0|"]
    texts += ["".join(rng.choice(["a ", "b ", "cé ", "\n", "d# ", "  "]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    rows = divergence.judge(docs_of(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_quality_refuses_texts_without_the_common_words_of_their_language(spark):
    # All texts are made up for the test.
    rng = random.Random(3)
    common = {"en": "the of and to in is that for it as was with be by on not he his but at are this have from".split()}
    common["de"] = "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er".split()
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    prose = lambda lang: " ".join(rng.choice(common[lang]) if rng.random() < 0.4 else word() for _ in range(100))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "de"] * 80)]
    table = "\n".join(f"{word()} | {word()} | {word()}" for _ in range(30))
    rows += [(1000, " ".join(word() for _ in range(100)), "en"), (1001, table, "en"), (1002, prose("de"), "en"), (1003, prose("en"), "de")]
    judged = {r.doc_id: r for r in divergence.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed for r in judged.values())
    assert {i for i, r in judged.items() if not r.kept} == {1000, 1001, 1002, 1003}


def test_quality_refuses_noise_and_keeps_prose(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    judged = divergence.judge(docs).join(labels, "doc_id").where("n_words >= 50 AND NOT base_failed")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.6
