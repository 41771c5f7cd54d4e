"""File scans of raw feed folders.

``spark.read.text`` keeps blank lines (the CSV reader would drop them, and they must be
rejects) and strips LF and CRLF endings. Globs select exactly the feed layout; a glob that
matches nothing raises ``PATH_NOT_FOUND``, which is left to the caller. The result has the
landing-table columns that a scan can know: ``source_file`` relative to the feed root and
``line``; ``snapshot`` is added for snapshot scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.session import job_folder
from meterlens.sources import layout as L
from meterlens.sources.landing import read_landing, table_path, write_by_day

# Trailing part of a scanned path that is relative to the feed root.
_SNAPSHOT_TAIL = r"([0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+)\z"
_FLAT_TAIL = r"([^/]+/[^/]+)\z"


def _scan(spark: SparkSession, glob: str, tail: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    return spark.read.text(glob).select(
        F.regexp_extract(path, tail, 1).alias("source_file"), F.col("value").alias("line")
    )


def scan_snapshot(spark: SparkSession, root: str, feed: str, snapshot: str = "*") -> DataFrame:
    """Lines of one feed in one daily snapshot folder (all snapshots with '*'): only files
    exactly four folders below the daily folder. Columns: source_file, line, snapshot."""
    df = _scan(spark, L.snapshot_glob(root, feed, snapshot), _SNAPSHOT_TAIL)
    return df.withColumn("snapshot", L.snapshot_of("source_file"))


def scan_flat(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Lines of one feed from its flat folder. Columns: source_file, line, snapshot (NULL)."""
    df = _scan(spark, L.flat_glob(root, feed), _FLAT_TAIL)
    return df.withColumn("snapshot", F.lit(None).cast("string"))


def _exists(spark: SparkSession, glob: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def landing_rows(spark: SparkSession, root: str, feed: str, snapshot: str = "*", line_end: str = "\n") -> DataFrame:
    """A feed's raw files as rows of its landing table: source_file, line_no (from 1), line and
    file_time (when the file was last changed).

    Only ``line_end`` ends a line; all else, a lone carriage return too, is text. Large files are
    read in blocks by many tasks. Each block's lines are counted, and the lines of a file's earlier
    blocks come first. The lines are kept in the checkpoint folder meanwhile, because a second scan
    could cut the files into other blocks. What holds for a whole block, such as its file's name, is
    worked out once for it. Spark skips files whose name starts with ``_`` or ``.``.
    """
    spec = L.layout(feed)
    scans = [(L.snapshot_glob(root, feed, snapshot), L.SNAPSHOT_DEPTH + 2)] if spec.snapshot_glob else []
    scans += [(L.flat_glob(root, feed), 2)] if spec.flat_glob else []
    frames = [
        spark.read.option("lineSep", line_end).text(glob).select(
            F.col("_metadata.file_path").alias("path"),
            F.lit(depth).alias("depth"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("file_time"),
        )
        for glob, depth in scans
        if _exists(spark, glob)
    ]
    if not frames:
        raise FileNotFoundError(f"no {feed} files below {root}")
    folder = job_folder(spark, f"landing/{feed}")
    reduce(DataFrame.unionByName, frames).write.parquet(folder)
    rows = spark.read.parquet(folder)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # a path is given in URI form, where only % starts an escape
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    blocks = rows.groupBy("path", "block", "depth").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "path", "block", F.call_function("substring_index", path, F.lit("/"), -F.col("depth")).alias("source_file"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"),
    )
    return rows.join(blocks, ["path", "block"]).select(
        "source_file", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line", "file_time"
    )


def land_folder(spark: SparkSession, root: str, out_root: str, snapshot: str = "*", line_end: str = "\n") -> None:
    """Adds the files of all four feeds below ``root`` to the landing tables in ``out_root``, which
    are divided by day. Landing a file again does no harm, because jobs count each of its lines once."""
    for feed in L.FEED_ORDER:
        write_by_day(landing_rows(spark, root, feed, snapshot, line_end), table_path(out_root, L.layout(feed).table))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all four landing tables below ``root``, each with its feed."""
    frames = [
        read_landing(spark, root, L.layout(feed).table).select(F.lit(feed).alias("feed"), "source_file", "line_no", "line", "file_time")
        for feed in L.FEED_ORDER
    ]
    return reduce(DataFrame.unionByName, frames)
