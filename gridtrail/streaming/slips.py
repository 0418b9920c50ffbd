"""Continuous slip watch with Structured Streaming.

Arriving snapshot rows are processed per micro-batch (``foreachBatch``):

1. the batch's snapshots are appended to the store under a folder named
   by the batch id; a batch replayed after a failure appends an exact
   repeat, which counts once like any repeated snapshot;
2. for the sheets the batch touches, the snapshot keys in the store (keys
   only, no content) give the consecutive pairs before and after it.  A new
   snapshot adds pairs, and a late one also parts a pair that was consecutive;
3. only the snapshots of added and parted pairs are compared, read from the
   folders of the batches that brought them, and their slips are appended to
   the log ``slips/batch=<id>`` as ``added`` or ``withdrawn``.

A batch therefore writes what it changed and nothing else.  A parted pair
never becomes consecutive again, so the current slips are those added and
never withdrawn, whatever is repeated.  Progress lives in the stream's
checkpoint; a restart replays at most the unfinished batch, whose outputs
only repeat rows exactly, so nothing is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as change_ops
from ..session import checkpointed, expect_long_rows
from ..sources.files import exists
from ..sources.snapshots import SHEET_KEY, SNAPSHOT_KEY

SLIP_COLUMNS = ["created_at", "manuf", "sheet_name", "row_no", "po_item", "key", "old_date", "new_date", "days"]
PAIR = ["manuf", "sheet_name", "created_at", "prev_created_at"]


def pair_slips(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Date slips of the given consecutive pairs, with the pair's earlier run time."""
    changes = change_ops.cell_change_log(history, pairs)
    d = change_ops.dated_changes(changes).where(F.col("days") > 0)
    return d.select(
        "created_at", "prev_created_at", "manuf", "sheet_name", "row_no",
        F.regexp_replace("po_item", ",", ".").alias("po_item"), "key", "old_date", "new_date",
        F.col("days").cast("int").alias("days"),
    )


def batches_of(keys: DataFrame, pairs: DataFrame) -> list[int]:
    """The batches that stored a snapshot of ``pairs``; contents are read from their folders only."""
    earlier = pairs.select(*SHEET_KEY, F.col("prev_created_at").alias("created_at"))
    snapshots = pairs.select(*SNAPSHOT_KEY).unionByName(earlier)
    return [r.batch for r in keys.join(snapshots, on=SNAPSHOT_KEY, how="left_semi").select("batch").distinct().collect()]


class SlipWatch:
    """State folders of one watch: ``store`` (snapshots) and ``slips`` (results)."""

    def __init__(self, spark: SparkSession, root: str):
        expect_long_rows(spark)
        self.spark = spark
        self.store = os.path.join(root, "store")
        self.slips = os.path.join(root, "slips")
        self.checkpoint = os.path.join(root, "checkpoint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SNAPSHOT_KEY, "content")
        rows.write.mode("append").option("compression", "zstd").parquet(os.path.join(self.store, f"batch={batch_id}"))
        touched = rows.select(*SHEET_KEY).distinct()
        store = self.spark.read.parquet(self.store)
        keys = checkpointed(store.select(*SNAPSHOT_KEY, "batch").join(touched, on=SHEET_KEY, how="left_semi"))
        before = change_ops.snapshot_pairs(keys.where(F.col("batch") != batch_id)).select(*PAIR)
        after = change_ops.snapshot_pairs(keys).select(*PAIR)
        pairs = after.join(before, on=PAIR, how="left_anti").withColumn("change", F.lit("added"))
        pairs = checkpointed(pairs.unionByName(before.join(after, on=PAIR, how="left_anti").withColumn("change", F.lit("withdrawn"))))
        # The pairs pick their snapshots from the store where it lies; only keys were joined so far.
        # Parted pairs aren't consecutive in the store any more, so each kind is compared among its own snapshots.
        for change in ("added", "withdrawn"):
            of = pairs.where(F.col("change") == change).select(*PAIR)
            if of.isEmpty():
                continue
            held = batches_of(keys if change == "added" else keys.where(F.col("batch") != batch_id), of)
            kept = store.where(F.col("batch").isin(held))
            slips = pair_slips(kept.select(*SNAPSHOT_KEY, "content"), of).withColumn("change", F.lit(change))
            slips.write.mode("append").parquet(os.path.join(self.slips, f"batch={batch_id}"))

    def run(self, source: DataFrame, available_now: bool = True):
        """Start the watch over a snapshot stream; ``available_now`` drains what has arrived and stops."""
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self) -> DataFrame:
        """The current slips: those added and not withdrawn."""
        if not exists(self.spark, self.slips):
            schema = "created_at timestamp, manuf string, sheet_name string, row_no int, po_item string, key string, old_date date, new_date date, days int"
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.slips)
        withdrawn = log.where(F.col("change") == "withdrawn").select(*PAIR)
        added = log.where(F.col("change") == "added").drop("batch", "change").distinct()
        return added.join(withdrawn, on=PAIR, how="left_anti").select(*SLIP_COLUMNS)


def snapshot_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Snapshot rows landing as parquet files in the folder ``landing``, oldest file first."""
    schema = "created_at timestamp, manuf string, sheet_name string, content string"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )
