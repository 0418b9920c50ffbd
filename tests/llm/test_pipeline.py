"""The corpus pipeline on the small tables, with odd rows and columns added."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridtrail.llm.storage import stored, temporary_tables


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", None, None, None)], docs.schema)
    docs = docs.union(odd).union(docs.limit(3)).withColumn("score", F.lit(9)).withColumn("key", F.lit("k"))
    for name, stage in corpus_pipeline.STAGES:
        done = stored(stage(spark, docs, small), "stage")
        assert done.columns[: len(docs.columns)] == docs.columns, name
        assert stage(spark, docs.limit(0), small).count() == 0, name
        if name == "exact dedup":
            bare = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", "")
            assert done.count() == done.select(bare).distinct().count() == docs.select(bare).distinct().count()
        docs = done
    assert docs.where("size(tokens) = 0 AND length(text) > 0").isEmpty() and docs.count() > 100


def test_temporary_tables_are_removed_and_results_stay(spark):
    with temporary_tables(spark):
        first = stored(spark.range(5), "first")
        with temporary_tables(spark):
            result = stored(first.where("id > 2"), "result", keep=True)
        assert result.count() == 2 and first.count() == 5
        last = stored(result, "last", keep=True)
    assert last.count() == 2
    for gone in (first, result):
        with pytest.raises(Exception, match="(?i)not.exist"):
            gone.collect()


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f)
    before = files()
    table = stored(spark.range(1000).repartition(3).groupBy("id").count(), "counts")
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before and table.count() == 1000
