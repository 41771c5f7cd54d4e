"""Session settings and the shared folder for lineage cuts and stream state.

Jobs never pick a machine-local folder: checkpoints, stream state and staged tables go under
the folder the cluster names in ``spark.checkpoint.dir``. Only where that is unset (a
laptop session) is a folder below the session's warehouse used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; UTC keeps reading times and
# run ids independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # HotSpot never compiles methods above 8000 bytes of bytecode; larger generated code
    # would run interpreted, so split it into smaller pieces instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Line-key deduplication is a keys-only aggregation over long strings, which the
    # first-level fast hash map handles poorly; the regular hash map is faster for it.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Keeping the first row per line key would otherwise add a sort of every map task's
    # rows before the shuffle, which removes almost nothing because copies are rare.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when set, else the
    context's checkpoint folder. In a local session ``<warehouse>/_checkpoints`` serves (and
    becomes the context's checkpoint folder); on a cluster the setting must be there."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame, name: str = "steps") -> DataFrame:
    """``df`` computed once and kept as a table in the checkpoint folder, where it outlives lost
    executors. ``DataFrame.checkpoint`` would also keep what the optimizer knows of ``df``, which
    multiplies in each round of a loop until it fills the driver."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of a job below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/meterlens/{job}/{run or uuid.uuid4().hex}"
