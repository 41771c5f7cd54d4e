"""Registry queries: meters per phase, duplicate listings, changes between snapshots, the
meter master table and phase history, and registered meters that stay silent.

A meter's phase in a snapshot is that of its valid record with the greatest
(source_file, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.operators import metrics as M
from meterlens.plans.feeds import parsed, valid_feed, with_feeds


def registry(spark: SparkSession, root: str) -> DataFrame:
    return valid_feed(spark, root, "registry")


def distinct_meters_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per registry snapshot and phase: distinct meters whose phase it is, and valid records
    with that phase."""
    reg = registry(spark, root)
    records = reg.groupBy("snapshot", "phase").agg(F.count(F.lit(1)).alias("n_records"))
    meters = (
        M.meter_phase(reg).groupBy("snapshot", "phase").agg(F.count(F.lit(1)).alias("n_meters"))
    )
    return records.join(meters, ["snapshot", "phase"], "left").select(
        "snapshot",
        "phase",
        F.coalesce("n_meters", F.lit(0)).cast("bigint").alias("n_meters"),
        "n_records",
    )


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: meters listed more than once, their distinct phases (sorted) and whether
    the phases disagree (exact text)."""
    return (
        registry(spark, root)
        .groupBy("snapshot", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sort_array(F.collect_set("phase")).alias("phases"),
        )
        .filter(F.col("n_records") >= 2)
        .withColumn("conflict", F.size("phases") > 1)
    )


def _previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """(snapshot, previous) over a small table of distinct snapshot names."""
    w = Window.orderBy("snapshot")
    return snapshots.select("snapshot", F.lag("snapshot").over(w).alias("previous"))


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot after the first: meters added or removed since the previous snapshot
    with registry files, and meters whose phase changed."""
    lines = parsed(spark, root, "registry")
    snaps = _previous_snapshots(lines.select("snapshot").distinct()).filter(
        F.col("previous").isNotNull()
    )
    phases = M.meter_phase(lines.filter(F.col("reason").isNull()))
    new = phases.join(snaps.select("snapshot"), "snapshot").withColumnRenamed("phase", "new_phase")
    old = (
        phases.join(snaps.withColumnRenamed("snapshot", "_next"), F.col("snapshot") == F.col("previous"))
        .select(F.col("_next").alias("snapshot"), "meter_id", F.col("phase").alias("old_phase"))
    )
    both = new.join(old, ["snapshot", "meter_id"], "full")
    change = (
        F.when(F.col("old_phase").isNull(), F.lit("added"))
        .when(F.col("new_phase").isNull(), F.lit("removed"))
        .when(F.col("old_phase") != F.col("new_phase"), F.lit("phase"))
    )
    return both.select("snapshot", "meter_id", change.alias("change"), "old_phase", "new_phase").filter(
        F.col("change").isNotNull()
    )


def phase_runs(phases: DataFrame) -> DataFrame:
    """Runs of equal phase over each meter's (snapshot, phase) rows. The windows span one
    meter's snapshots."""
    w = Window.partitionBy("meter_id").orderBy("snapshot")
    starts = phases.withColumn(
        "_start",
        F.when(
            F.lag("phase").over(w).isNull() | (F.lag("phase").over(w) != F.col("phase")), 1
        ).otherwise(0),
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w))
    grouped = runs.groupBy("meter_id", "_run").agg(
        F.first("phase").alias("phase"),
        F.min("snapshot").alias("valid_from"),
        F.max("snapshot").alias("valid_to"),
    )
    last = Window.partitionBy("meter_id")
    return grouped.select(
        "meter_id",
        "phase",
        "valid_from",
        "valid_to",
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def silent_registered_meters(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: registered meters with no valid current reading in that snapshot, with
    the number of consecutive earlier snapshots (ending just before it) in which they were
    also registered and silent. Snapshots are those with registry or reading files."""
    reg = registry(spark, root)
    phases = M.meter_phase(reg)
    readings = valid_feed(spark, root, "current").select("snapshot", "meter_id").distinct()
    silent = phases.join(readings, ["snapshot", "meter_id"], "left_anti")
    snaps = (
        parsed(spark, root, "registry").select("snapshot")
        .unionByName(parsed(spark, root, "current").select("snapshot"))
        .distinct()
    )
    idx = snaps.select("snapshot", F.row_number().over(Window.orderBy("snapshot")).alias("_i"))
    s = silent.join(idx, "snapshot")
    w = Window.partitionBy("meter_id").orderBy("_i")
    s = s.withColumn("_grp", F.col("_i") - F.row_number().over(w))
    run = Window.partitionBy("meter_id", "_grp").orderBy("_i")
    return s.select(
        "snapshot",
        "meter_id",
        "phase",
        (F.row_number().over(run) - 1).cast("int").alias("days_silent"),
    )


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements over meterlens.plans.feeds.FEED_CTES_SQL; tests compare the queries
# above with them.

PHASE_CTE_SQL = (
    "ph AS (SELECT snapshot, meter_id, arg_max(phase, (source_file, line_no)) AS phase "
    "       FROM registry_v GROUP BY ALL) "
)
DISTINCT_METERS_BY_PHASE_SQL = with_feeds(
    PHASE_CTE_SQL + ", rc AS (SELECT snapshot, phase, count(*) AS n FROM registry_v GROUP BY ALL), "
    "mc AS (SELECT snapshot, phase, count(*) AS m FROM ph GROUP BY ALL) "
    "SELECT rc.snapshot, rc.phase, coalesce(m, 0), n FROM rc LEFT JOIN mc "
    "ON rc.snapshot = mc.snapshot AND rc.phase = mc.phase"
)
REGISTRY_CONFLICTS_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, meter_id, count(*), list_sort(list_distinct(list(phase))), "
    "count(DISTINCT phase) > 1 FROM registry_v GROUP BY ALL HAVING count(*) >= 2"
)
REGISTRY_CHANGES_SQL = with_feeds(
    PHASE_CTE_SQL + ", sn AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev "
    "              FROM (SELECT DISTINCT snapshot FROM registry_c)), "
    "cur AS (SELECT ph.* FROM ph JOIN sn USING (snapshot) WHERE prev IS NOT NULL), "
    "old AS (SELECT sn.snapshot, ph.meter_id, ph.phase FROM sn JOIN ph ON ph.snapshot = sn.prev) "
    "SELECT coalesce(c.snapshot, o.snapshot), coalesce(c.meter_id, o.meter_id), "
    "CASE WHEN o.meter_id IS NULL THEN 'added' WHEN c.meter_id IS NULL THEN 'removed' "
    "ELSE 'phase' END, o.phase, c.phase FROM cur c FULL JOIN old o "
    "ON c.snapshot = o.snapshot AND c.meter_id = o.meter_id "
    "WHERE c.meter_id IS NULL OR o.meter_id IS NULL OR c.phase <> o.phase"
)
SILENT_REGISTERED_METERS_SQL = with_feeds(
    PHASE_CTE_SQL + ", sn AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS i FROM "
    "  (SELECT snapshot FROM registry_c UNION SELECT snapshot FROM current_c)), "
    "s AS (SELECT ph.*, sn.i FROM ph JOIN sn USING (snapshot) WHERE NOT EXISTS "
    "  (SELECT 1 FROM current_v c WHERE c.snapshot = ph.snapshot AND c.meter_id = ph.meter_id)), "
    "g AS (SELECT *, i - row_number() OVER (PARTITION BY meter_id ORDER BY i) AS grp FROM s) "
    "SELECT snapshot, meter_id, phase, "
    "CAST(row_number() OVER (PARTITION BY meter_id, grp ORDER BY i) - 1 AS INTEGER) FROM g"
)
