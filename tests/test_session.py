"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from gridtrail.session import LONG_ROWS_AT_ONCE, ensure_checkpoint_dir
from gridtrail.sources.tables import read_table


def session(**conf):
    """The two parts of a session that the choice of folder reads."""
    settings = {k.replace("_", "."): v for k, v in conf.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=settings.get), sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "k8s://host", "local-cluster[3,2,1000]"])
def test_clusters_need_a_shared_folder(master):
    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(session(spark_master=master))
    shared = {"spark.checkpoint.dir": "hdfs:///shared", "spark.master": master}
    assert ensure_checkpoint_dir(session(**shared)) == "hdfs:///shared"


@pytest.mark.parametrize("table", ["schedule_values", "schedule_colors"])
def test_snapshots_are_read_few_rows_at_once(spark, small, table):
    own, name = spark.newSession(), "spark.sql.parquet.columnarReaderBatchSize"
    read_table(own, small, "manufacturers")
    assert own.conf.get(name) == "4096"
    read_table(own, small, table)
    assert int(own.conf.get(name)) == LONG_ROWS_AT_ONCE
    own.conf.set(name, "16")
    read_table(own, small, table)
    assert own.conf.get(name) == "16"
