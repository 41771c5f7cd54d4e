"""Landing tables: raw feed lines as a line reader delivered them.

Each landing table has ``source_file`` (path relative to the feed root), ``line_no``
(1-based), ``line`` (raw, untrimmed, possibly empty or NULL) and ``file_time`` (when the
file landed). A file loaded twice repeats every row exactly, so rows sharing
``(source_file, line_no)`` are copies and count once; equal text at other positions is
genuine and stays.

Removing copies groups on ``(source_file, line_no)``: at most a handful of rows share a key,
so the shuffle is skew-free even when one file or one meter holds a large share of all rows.
The layout filter runs first, so decoy files never reach the shuffle. Lines are dealt as they are
read, without sorting or grouping them before, and large tables are dealt into parts of a fixed size,
so that no task needs more memory as a table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.sources import layout as L
from meterlens.sources import sinks

LINE_KEY = ["source_file", "line_no"]
PART_BYTES = 8 << 20  # of a table's files for each part: a million short lines, 300 MB while they are sorted
DAY = "day"  # names the part of a landing table that holds one snapshot, or "flat"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landing table under ``root`` (``<root>/<table>.parquet``)."""
    return spark.read.parquet(table_path(root, table))


def parts_of(spark: SparkSession, root: str, table: str) -> int:
    """Into how many parts to deal the lines of a landing table: in proportion to its size."""
    return math.ceil(sinks.stored_bytes(spark, table_path(root, table)) / PART_BYTES)


def exceeds_usual(spark: SparkSession, parts: int) -> bool:
    """Whether the session's usual parts could be larger than ``parts`` are. Adaptive execution joins
    small shuffle partitions until there is about one for each core."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parts > min(usual, spark.sparkContext.defaultParallelism)


def by_line(lines: DataFrame, parts: int) -> DataFrame:
    """``lines`` dealt by line key into ``parts``, or into the session's usual number where that is enough.
    Later steps on that key keep the parts. If they dealt the lines themselves, each task would first
    sort or group all that it reads of a file, and gain nothing, because copies are rare."""
    return lines.repartition(*([parts] if exceeds_usual(lines.sparkSession, parts) else []), *LINE_KEY)


def write_by_day(lines: DataFrame, path: str) -> None:
    """Adds landing rows to the table at ``path``, a folder for each snapshot and one for the flat
    files, so that jobs on one day read only that day's folder."""
    day = F.coalesce(L.snapshot_of("source_file"), F.lit("flat"))
    lines.withColumn(DAY, day).write.mode("append").partitionBy(DAY).parquet(path)


def drop_reload_copies(lines: DataFrame, parts: int = 0) -> DataFrame:
    """One row per ``(source_file, line_no)``: removes rows a file reload repeated.

    Rows are hash-partitioned on the line key, so copies meet in one task and no task can
    receive a hot file or meter; the first row of each key is kept (copies are identical,
    so any one will do). Predicates on parsed values cannot pass below this window, so
    every consumer of a feed in a plan (valid-row aggregates, the reject section, other
    reports of the same feed) shares one scan and one shuffle instead of repeating them.
    ``parts`` (see :func:`parts_of`) keeps the tasks small when there are many lines.
    """
    first = Window.partitionBy(*LINE_KEY).orderBy("line_no")
    return by_line(lines, parts).withColumn("_copy", F.row_number().over(first)).filter("_copy = 1").drop("_copy")


def select_feed(
    lines: DataFrame,
    feed: str,
    layouts: tuple[str, ...] = ("snapshot",),
    with_file_time: bool = False,
    parts: int = 0,
) -> DataFrame:
    """The feed's lines from files of the given layouts, with their ``snapshot``.

    ``snapshot`` is the daily folder for snapshot-layout files and NULL for flat ones.
    Copies from reloads are removed.
    """
    cols = ["source_file", "line_no", "line"] + (["file_time"] if with_file_time else [])
    selected = lines.select(*cols).filter(L.selection("source_file", feed, layouts))
    snapshot = L.snapshot_of("source_file", always=tuple(layouts) == ("snapshot",))
    return drop_reload_copies(selected, parts).withColumn("snapshot", snapshot)


def feed_lines(
    spark: SparkSession,
    root: str,
    feed: str,
    layouts: tuple[str, ...] = ("snapshot",),
    with_file_time: bool = False,
    snapshot: str | None = None,
) -> DataFrame:
    """Reads a feed's landing table and keeps the exact-layout lines, once each; with
    ``snapshot``, only those of that day. Of a table divided by day, nothing else is read then."""
    lines = read_landing(spark, root, L.layout(feed).table)
    if snapshot:
        lines = lines.filter(F.col("source_file").startswith(f"{snapshot}/"))
        if DAY in lines.columns:
            lines = lines.filter(F.col(DAY).cast("string") == snapshot)
    parts = 0 if snapshot else parts_of(spark, root, L.layout(feed).table)
    return select_feed(lines, feed, layouts, with_file_time, parts)


def tagged_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Distinct files of a landing table with the feed and snapshot a layout-exact scan
    reads them as (feed NULL: not read) and their distinct line count."""
    df = read_landing(spark, root, table)
    return (
        by_line(df.select(*LINE_KEY), parts_of(spark, root, table)).groupBy("source_file")
        .agg(F.countDistinct("line_no").alias("lines"))
        .select(
            F.lit(table).alias("table_name"),
            "source_file",
            L.feed_of_table(table, "source_file").alias("feed"),
            F.when(
                L.feed_of_table(table, "source_file").isNotNull(), L.snapshot_of("source_file")
            ).alias("snapshot"),
            F.col("lines").cast("bigint").alias("lines"),
        )
    )
