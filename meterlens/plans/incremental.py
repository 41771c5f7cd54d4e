"""Incremental loading of newly landed reading files into the typed readings table.

Each run picks snapshot-layout reading files that no committed run has loaded, parses all
their lines (reload copies removed) and writes them under the run's own folder:
``<target>/readings/run=<id>/snapshot=<day>/`` for valid readings and
``<target>/quarantine/run=<id>/`` for rejects. Only then is the run committed, by writing
its file list to ``<target>/loaded/run=<id>/``. Readers see only committed runs, so a run
that stops half-way leaves nothing visible; the next run loads the same files again under
a new id. A file is always loaded whole within one run, so its rows appear together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import parse
from meterlens.session import checkpoint_root, job_folder
from meterlens.sources import landing
from meterlens.sources import layout as L
from meterlens.sources import sinks

TYPED_COLUMNS = [
    "snapshot", "source_file", "line_no", "meter_id", "read_at", "channel", "score", "band",
]
READINGS_SCHEMA = (
    "source_file STRING, line_no INT, meter_id STRING, read_at TIMESTAMP, channel STRING, "
    "score INT, band INT, run STRING, snapshot STRING"
)
QUARANTINE_SCHEMA = (
    "feed STRING, reason STRING, source_file STRING, line_no INT, line STRING, run STRING"
)
LOG_SCHEMA = "source_file STRING, run STRING"


def committed_runs(spark: SparkSession, target: str) -> DataFrame:
    """Distinct run ids that finished; empty before the first commit."""
    log = f"{target}/loaded"
    if not sinks.path_exists(spark, log):
        return spark.createDataFrame([], "run STRING")
    return spark.read.schema(LOG_SCHEMA).parquet(log).select("run").distinct()


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    log = f"{target}/loaded"
    if not sinks.path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def load_new_files(
    spark: SparkSession, root: str, target: str, max_files: int | None = None
) -> int:
    """Loads up to ``max_files`` reading files not loaded before (all of them when None)
    and commits them; returns how many files the run committed."""
    run = uuid.uuid4().hex
    raw = landing.read_landing(spark, root, L.CURRENT.table).filter(
        L.snapshot_match("source_file", "current")
    )
    pending = raw.select("source_file").distinct().join(
        loaded_files(spark, target), "source_file", "left_anti"
    )
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    # Fix the run's file list before anything is written, so re-evaluation cannot change it.
    checkpoint_root(spark)
    pending = pending.checkpoint(eager=True)
    n_files = pending.count()
    if n_files == 0:
        return 0
    parts = landing.parts_of(spark, root, L.CURRENT.table)
    lines = landing.select_feed(raw.join(pending, "source_file", "left_semi"), "current", parts=parts)
    classified = parse.classify(lines, "current")
    parse.valid(classified).select(*TYPED_COLUMNS).write.mode("errorifexists").partitionBy(
        "snapshot"
    ).parquet(f"{target}/readings/run={run}")
    parse.rejects(classified, "current").drop("snapshot").write.mode("errorifexists").parquet(
        f"{target}/quarantine/run={run}"
    )
    pending.write.mode("errorifexists").parquet(f"{target}/loaded/run={run}")
    return n_files


def committed_readings(spark: SparkSession, target: str) -> DataFrame:
    """The typed readings table: rows of committed runs only."""
    path = f"{target}/readings"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], READINGS_SCHEMA).select(*TYPED_COLUMNS)
    rows = spark.read.schema(READINGS_SCHEMA).parquet(path)
    return rows.join(committed_runs(spark, target), "run", "left_semi").select(*TYPED_COLUMNS)


def committed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/quarantine"
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA).drop("run")
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return rows.join(committed_runs(spark, target), "run", "left_semi").drop("run")


def incremental_snapshot_load(
    spark: SparkSession, root: str, target: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Loads all new reading files and returns the typed readings table, which then equals a
    full parse of the feed. One run reads the table once for all new files; ``files_per_run``
    splits the load into runs that commit on their own, each with a pass of its own."""
    target = target or job_folder(spark, "incremental_snapshot_load")
    while load_new_files(spark, root, target, files_per_run) > 0 and files_per_run is not None:
        pass
    return committed_readings(spark, target)
