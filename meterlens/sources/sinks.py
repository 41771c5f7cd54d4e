"""Sinks: typed tables and timestamped report folders.

A report run goes to its own folder ``<job>_<yyyyMMdd-HHmmss>`` (UTC run time) holding one
JSON object per report row, in report order. The rows are first written to a hidden staging
folder beside the target and then renamed into place, so a failing job never leaves a
partial report folder, and an existing folder is never overwritten: the run fails instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Internal columns of an ordered report: section position and detail sort key.
SECTION_NO = "_section_no"
SORT_KEY = "_sort_key"


def utc_run_id(now: _dt.datetime | None = None) -> str:
    """Run id ``yyyyMMdd-HHmmss`` of the given (default: current) UTC time."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime("%Y%m%d-%H%M%S")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    fs, jpath = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of all folders ``<path>/<name>=<n>``."""
    fs, jpath = _fs(spark, path)
    found = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return [int(folder.removeprefix(f"{name}=")) for folder in found if folder.startswith(f"{name}=")]


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Renames a staged folder into place; fails if the target exists."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"folder already exists: {final}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {final}")


def discard(spark: SparkSession, staged: str) -> None:
    """Deletes a staging folder this run created."""
    fs, jpath = _fs(spark, staged)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def ordered_rows(report: DataFrame) -> DataFrame:
    """Report rows in report order: per snapshot, summary, then detail by its sort key, then
    rejects by feed, source_file and line_no."""
    order = []
    if "snapshot" in report.columns:
        order.append(F.col("snapshot").asc_nulls_first())
    order += [
        F.col(SECTION_NO).asc(),
        F.col(SORT_KEY).desc_nulls_last(),
        F.col("item").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    ]
    return report.orderBy(*order)


def public_columns(report: DataFrame) -> DataFrame:
    return report.drop(SECTION_NO, SORT_KEY)


def write_text_report(report: DataFrame, path: str) -> None:
    """Writes report rows as JSON lines (NULL fields kept) in report order; fails if the
    path exists."""
    rows = report
    if SECTION_NO in report.columns:
        rows = public_columns(ordered_rows(report))
    (
        rows.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def write_timestamped_run(
    report: DataFrame, out_root: str, job: str, run_id: str | None = None
) -> str:
    """Writes a report to ``<out_root>/<job>_<run_id>`` through a staging folder and returns
    the final path. Nothing is left behind if the write fails."""
    spark = report.sparkSession
    run_id = run_id or utc_run_id()
    final = f"{out_root.rstrip('/')}/{job}_{run_id}"
    staged = f"{out_root.rstrip('/')}/_staging_{job}_{run_id}"
    if path_exists(spark, final):
        raise FileExistsError(f"report folder already exists: {final}")
    if path_exists(spark, staged):
        raise FileExistsError(f"staging folder already exists: {staged}")
    try:
        write_text_report(report, staged)
        publish(spark, staged, final)
    except BaseException:
        discard(spark, staged)
        raise
    return final


def write_partitioned_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a typed table as Parquet partitioned by ``snapshot``."""
    df.write.mode(mode).partitionBy("snapshot").parquet(path)
