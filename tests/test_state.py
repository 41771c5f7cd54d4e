"""Stateful jobs: restarts of streams, incremental loads, merges and upserts."""

import pytest
from pyspark.sql import functions as F

from meterlens.plans import feeds, incremental
from tests.compare import normalise


def test_incremental_load_is_the_same_for_any_run_size(spark, small, tmp_path):
    full = normalise(feeds.current_reading_parse(spark, small).collect())
    a = incremental.incremental_snapshot_load(spark, small, str(tmp_path / "a"), files_per_run=5)
    b = incremental.incremental_snapshot_load(spark, small, str(tmp_path / "b"), files_per_run=100)
    assert normalise(a.collect()) == full == normalise(b.collect())
    # A rerun over the same target finds nothing new.
    assert incremental.load_new_files(spark, small, str(tmp_path / "a")) == 0


def test_uncommitted_run_is_invisible(spark, small, tmp_path):
    target = str(tmp_path / "t")
    incremental.load_new_files(spark, small, target, max_files=2)
    committed = incremental.committed_readings(spark, target).count()
    # Rows written by a run that stopped before its commit entry.
    stray = incremental.committed_readings(spark, target).limit(5).withColumn("snapshot", F.lit("20990101"))
    stray.write.partitionBy("snapshot").parquet(f"{target}/readings/run=stopped")
    assert incremental.committed_readings(spark, target).count() == committed


def _land(spark, small, root, table, files, mode="append"):
    lines = spark.read.parquet(f"{small}/{table}.parquet").filter(F.col("source_file").isin(files))
    lines.coalesce(1).write.mode(mode).parquet(f"{root}/{table}.parquet")
