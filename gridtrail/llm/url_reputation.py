"""URL filter: explicit rules first, then the reputation of the host.

Pages with a known outcome (good or bad) are counted per host.  A host with few pages
says little on its own, so its rate of bad pages is shrunk towards that of its
registered domain, which is shrunk towards its suffix, and that towards all pages.
Each step is a beta-binomial model: the parent's rate is the prior mean, and the prior's
weight in pages is estimated from how far the children of that level spread.  A host is
blocked when the lower bound of its posterior rate exceeds a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import count_symbols, text_or_empty, words

#: Words that addresses of gambling, adult, drug and link-farm sites are made of.
BAD_ADDRESS_WORDS = [
    "adult", "ads", "bet", "bets", "betting", "camgirls", "casino", "escort", "escorts", "gambling", "jackpot",
    "payday", "pills", "poker", "porn", "porno", "sex", "slots", "spam", "viagra", "warez", "xxx",
]
#: A suffix under which sites are registered: ``uk``, but also ``co.uk``.
SUFFIX = r"(?:(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}|[^.]*)\z"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null.  Meant for a hand-kept list of rules."""
    fits = None
    for r in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fit = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fits = F.when(fit, found) if fits is None else fits.when(fit, found)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fits is None else fits


def symbol_outcome(html: Column | str, limit: float = 0.02) -> Column:
    """Outcome of a page from its content: 1 if symbols beyond those of its tags fill ``limit`` of it, null without content."""
    content = F.regexp_replace(text_or_empty(html), "<[^>]*>", "")
    return F.when(F.length(content) > 0, (count_symbols(content) > limit * F.length(content)).cast("int"))


def repetitive(text: Column, least_words: int = 100) -> Column:
    """Whether a text has far fewer different words than prose of its length, whose number grows with the root of all words."""
    listed = words(text)
    return (F.size(listed) >= least_words) & (F.size(F.array_distinct(listed)) < 4 * F.sqrt(F.size(listed)))


def page_outcome(url: Column | str, html: Column | str) -> Column:
    """Outcome of a page: 1 for a host named after a bad trade, dense symbols or repetitive content, else 0.

    Null, that is unknown, for a page without content whose host has no such name.
    """
    named = F.arrays_overlap(F.split(url_host(url), "[^a-z]+"), F.lit(BAD_ADDRESS_WORDS))
    content = F.regexp_replace(text_or_empty(html), "<[^>]*>", " ")
    return F.when(named, 1).otherwise(F.when(repetitive(content), 1).otherwise(symbol_outcome(html)))


def _shrunk(children: DataFrame, parents: DataFrame | None = None, up: str | None = None) -> DataFrame:
    """Posterior ``alpha, beta`` of each row of ``children`` (``bad``, ``n``), with the parent's mean as prior mean.

    Method of moments: with child rates p_i from n_i pages around the mean m, the excess of
    their spread over binomial noise gives the prior's weight in pages, kept within 1 to 1000.
    """
    if parents is None:
        overall = children.agg((F.sum("bad") + 0.5) / (F.sum("n") + 1)).scalar()
        known = children.withColumn("mean", overall)
    else:
        known = children.join(parents.select(up, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean")), up)
    m, n, bad = F.col("mean"), F.col("n"), F.col("bad")
    noise = m * (1 - m)
    seen, expected = F.sum(n * F.pow(bad / n - m, 2)), F.sum(noise)
    excess = (seen - expected) / F.nullif(F.sum(n * noise) - expected, F.lit(0.0))
    weight = F.when(excess > 0.001, F.greatest(1 / excess - 1, F.lit(1.0))).otherwise(1000.0)
    fitted = known.withColumn("weight", known.where(n > 0).agg(weight).scalar())
    return fitted.withColumn("alpha", bad + m * F.col("weight")).withColumn("beta", n - bad + (1 - m) * F.col("weight"))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, pages, bad_pages, bad_rate, bad_rate_low`` from rows ``host, bad`` (1, 0, or null when unknown).

    The registered domain is the suffix (``com``, ``co.uk``) with the label before it.
    ``bad_rate_low`` is the posterior mean less ``z`` posterior standard deviations.
    """
    hosts = outcomes.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
    domain = F.regexp_extract("host", rf"(?:^|\.)([^.]*\.{SUFFIX})", 1)
    hosts = hosts.withColumn("domain", F.when(domain != "", domain).otherwise(F.col("host")))
    # Every level below reads the counts several times, so the pages are counted once.
    hosts = stored(hosts.withColumn("suffix", F.regexp_extract("host", rf"(?:^|\.)({SUFFIX})", 1)), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    by_suffix = _shrunk(suffixes)
    by_domain = _shrunk(domains, by_suffix, "suffix").select("domain", "alpha", "beta")
    a, b = F.col("alpha"), F.col("beta")
    rate = a / (a + b)
    return _shrunk(hosts, by_domain, "domain").select(
        "host",
        F.col("n").alias("pages"),
        F.col("bad").alias("bad_pages"),
        rate.alias("bad_rate"),
        F.greatest(F.lit(0.0), rate - z * F.sqrt(rate * (1 - rate) / (a + b + 1))).alias("bad_rate_low"),
    )


def filter_urls(pages: DataFrame, rules: list[UrlRule], outcome: Column, limit: float = 0.5) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict, bad_rate, bad_rate_low``.

    The longest fitting rule decides.  Other pages are blocked when their host's lower bound
    exceeds ``limit``.  ``outcome`` marks a page bad (1), good (0) or unknown (null).  A null
    URL, or one without ``://``, has an empty host and path and takes the reputation of the
    empty host.  Repeated rows each get a verdict and count as pages of their host.
    """
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), outcome.alias("bad"))
    reputation = host_reputation(parsed).select("host", "bad_rate", "bad_rate_low")
    judged = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host", "left")
    by_host = F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), by_host).alias("verdict"), "bad_rate", "bad_rate_low",
    )
