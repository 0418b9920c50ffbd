"""Each operator applied to its whole table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    bpe,
    divergence,
    exact_duplicates,
    languages,
    mixing,
    near_duplicates,
    packing,
    passages,
    token_files,
    toxicity,
    url_reputation,
    vector_codes,
)
from .storage import shared_path
from .url_reputation import UrlRule

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def token_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lies in the token files, read back from them."""
    docs = read_table(spark, base, "documents")
    return token_files.read_documents(spark, token_files.write_token_files(docs, shared_path(spark, "tokens")))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs).drop("text"))
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by rule or host reputation."""
    return url_reputation.filter_urls(read_table(spark, base, "pages"), URL_RULES, url_reputation.page_outcome("url", "html"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts each document belongs to."""
    return exact_duplicates.find_copies(read_table(spark, base, "documents"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    return divergence.judge(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix(read_table(spark, base, "documents"))


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """The passages that two or more documents share, and which of them to remove."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def _fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, by the CRC-32 of its ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, base, "documents")
    field = languages.train(docs.where(_fold(4) != 2).select("text", "lang"))
    labelled = languages.label_languages(docs, field)
    return labelled.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity score; a fifth of the labels is held out from training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding as 16 codebook numbers, with the error that this makes in total and by label."""
    codes, books = vector_codes.encode_vectors(read_table(spark, base, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
