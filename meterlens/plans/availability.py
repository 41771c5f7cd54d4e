"""Which meters keep reporting, and when whole concentrators fall silent.

Both jobs read every table of current-format readings. Lines that a reload repeated change nothing
here, so they aren't removed first, which saves a shuffle of all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions import fields as X
from meterlens.operators import parse
from meterlens.plans.feeds import with_feeds
from meterlens.sources import landing
from meterlens.sources import layout as L

READING_TABLES = ("reading_lines", "winter_reading_lines")

SILENCE_HOURS = 24  # a meter counts as silent between readings further apart than this
OUTAGE_HOURS = 1  # shorter stretches aren't outages
PERIOD = 28  # snapshots whose runs are summed up together


def reading_lines(spark: SparkSession, root: str, tables: tuple[str, ...] = READING_TABLES) -> DataFrame:
    """Classified current-format lines of several landing tables, with repeats."""
    lines = reduce(
        DataFrame.unionByName, [landing.read_landing(spark, root, t).select("source_file", "line_no", "line") for t in tables]
    ).filter(L.snapshot_match("source_file", "current"))
    return parse.classify(lines.withColumn("snapshot", L.snapshot_of("source_file", always=True)), "current")


# --- reporting streaks --------------------------------------------------------------------


def snapshot_sequence(lines: DataFrame) -> DataFrame:
    """``(snapshot, no)``: the snapshots that have a file, numbered from 0 in order. One row a day."""
    return lines.select("snapshot").distinct().withColumn("no", F.row_number().over(Window.orderBy("snapshot")) - 1)


def run_summaries(reported: DataFrame, days: int, period: int = PERIOD) -> DataFrame:
    """Sums up the runs of each meter within periods of the sequence.

    ``reported (meter_id, no)`` may repeat rows. A summary holds the period's number and length, the
    run from its first day (head), the run up to its last day (tail) and the longest run. Summaries
    of earlier periods stay valid when more days arrive."""
    at = F.array_sort(F.collect_set((F.col("no") % period).cast("int"))).alias("at")
    length = F.least(F.lit(period), F.lit(days) - F.col("period") * period).cast("int")
    last = F.col("length") - 1
    longest = F.aggregate(
        "at", F.struct(F.lit(-2).alias("day"), F.lit(0).alias("run"), F.lit(0).alias("best")),
        lambda s, day: F.struct(
            day.alias("day"),
            F.when(day == s["day"] + 1, s["run"] + 1).otherwise(1).alias("run"),
            F.greatest(s["best"], F.when(day == s["day"] + 1, s["run"] + 1).otherwise(1)).alias("best"),
        ),
        lambda s: s["best"],
    )
    return (
        reported.groupBy("meter_id", F.floor(F.col("no") / period).alias("period")).agg(at).withColumn("length", length)
        .select(
            "meter_id", "period", "length",
            F.size(F.filter("at", lambda day, k: day == k)).alias("head"),
            F.size(F.filter("at", lambda day, k: last - day == F.size("at") - 1 - k)).alias("tail"),
            longest.alias("longest"),
        )
    )


def merged_runs(summaries: DataFrame, days: int, period: int = PERIOD) -> DataFrame:
    """Each meter's longest run and the one that reaches the last day, from its periods in order."""

    def add(total: Column, part: Column) -> Column:
        before = F.when(part["period"] == total["period"] + 1, total["tail"]).otherwise(0)
        whole = part["head"] == part["length"]
        return F.struct(
            part["period"].alias("period"),
            F.when(whole, before + part["length"]).otherwise(part["tail"]).alias("tail"),
            F.greatest(total["longest"], part["longest"], before + part["head"]).alias("longest"),
        )

    nothing = F.struct(F.lit(-2).cast("long").alias("period"), F.lit(0).alias("tail"), F.lit(0).alias("longest"))
    parts = F.array_sort(F.collect_list(F.struct("period", "length", "head", "tail", "longest")))
    runs = summaries.groupBy("meter_id").agg(F.aggregate(parts, nothing, add).alias("r"))
    current = F.when(F.col("r.period") == (days - 1) // period, F.col("r.tail")).otherwise(0)
    return runs.select("meter_id", F.col("r.longest").alias("longest_streak"), current.alias("current_streak"))


def meter_reporting_streaks(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    """Per meter with valid readings: the longest run of neighbouring snapshots in which it reports, and
    the run that ends with the last snapshot (0 if it is missing there). Days without any file
    interrupt no run."""
    lines = reading_lines(spark, root)
    sequence = snapshot_sequence(lines)
    days = sequence.count()
    reported = parse.valid(lines).select("snapshot", "meter_id").distinct().join(F.broadcast(sequence), "snapshot")  # one row a day
    return merged_runs(run_summaries(reported, days, period), days, period)


# --- outages ------------------------------------------------------------------------------


def silences(readings: DataFrame) -> DataFrame:
    """``(concentrator, silent_from, silent_to)`` of ``readings (concentrator, meter_id, read_at)``.

    No gap that is long enough lies within a day, so a day's first and last reading tell all."""
    day = F.floor(F.unix_seconds("read_at") / (SILENCE_HOURS * 3600)).alias("day")
    days = readings.groupBy("concentrator", "meter_id", day).agg(F.min("read_at").alias("first"), F.max("read_at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("concentrator", "meter_id").orderBy("day"))
    long = F.unix_micros("silent_to") - F.unix_micros("silent_from") > SILENCE_HOURS * 3_600_000_000
    return days.select("concentrator", before.alias("silent_from"), F.col("first").alias("silent_to")).filter(long)


def common_silences(silent: DataFrame, sizes: DataFrame) -> DataFrame:
    """Stretches in which more than half of a concentrator's meters are silent.

    A sweep over the moments at which silences begin or end: changes at the same moment are added up
    first, and the running sum tells how many meters are silent until the next one."""
    begin = silent.select("concentrator", F.col("silent_from").alias("at"), F.lit(1).alias("change"))
    end = silent.select("concentrator", F.col("silent_to").alias("at"), F.lit(-1).alias("change"))
    moments = begin.union(end).groupBy("concentrator", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("concentrator").orderBy("at")
    levels = moments.withColumns({"silent": F.sum("change").over(order), "until": F.lead("at").over(order)}).join(sizes, "concentrator")
    levels = levels.withColumn("out", 2 * F.col("silent") > F.col("meters"))
    starts = F.col("out") & ~F.coalesce(F.lag("out").over(order), F.lit(False))
    numbered = levels.withColumn("outage", F.sum(starts.cast("int")).over(order)).filter("out")
    return numbered.groupBy("concentrator", "outage", "meters").agg(
        F.min("at").alias("outage_start"), F.max("until").alias("outage_end"), F.max("silent").alias("max_silent")
    )


def concentrator_outages(spark: SparkSession, root: str) -> DataFrame:
    """Times of an hour or more in which most meters of a concentrator were silent together: between two
    readings over a day apart. Single silent meters make no outage."""
    readings = parse.valid(reading_lines(spark, root)).filter(
        F.col("read_at").isNotNull() & (F.col("meter_id") != X.FACTORY_DEFAULT_ID)
    ).select(L.concentrator_of("source_file").alias("concentrator"), "meter_id", "read_at")
    sizes = readings.groupBy("concentrator").agg(F.countDistinct("meter_id").alias("meters"))
    long = F.unix_micros("outage_end") - F.unix_micros("outage_start") >= OUTAGE_HOURS * 3_600_000_000
    return common_silences(silences(readings), sizes).filter(long).select(
        "concentrator", "outage_start", "outage_end", "meters", "max_silent"
    )


# --- reference SQL ------------------------------------------------------------------------


def _over_all_readings(body: str) -> str:
    both = " UNION ALL ".join(f"SELECT * FROM {table}" for table in READING_TABLES)
    return with_feeds(body).replace("FROM reading_lines\n", f"FROM ({both})\n")


METER_REPORTING_STREAKS_SQL = _over_all_readings(
    "days AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS no FROM (SELECT DISTINCT snapshot FROM current_l)), "
    "seen AS (SELECT DISTINCT meter_id, no FROM current_v JOIN days USING (snapshot)), "
    "runs AS (SELECT meter_id, count(*) AS n, max(no) AS upto FROM ("
    "  SELECT *, no - row_number() OVER (PARTITION BY meter_id ORDER BY no) AS run FROM seen) GROUP BY meter_id, run) "
    "SELECT meter_id, CAST(max(n) AS INTEGER), "
    "CAST(coalesce(max(n) FILTER (WHERE upto = (SELECT max(no) FROM days)), 0) AS INTEGER) FROM runs GROUP BY meter_id"
)
CONCENTRATOR_OUTAGES_SQL = _over_all_readings(
    "r AS (SELECT DISTINCT string_split(source_file, '/')[5] AS c, meter_id, read_at FROM current_v "
    f"  WHERE read_at IS NOT NULL AND meter_id <> '{X.FACTORY_DEFAULT_ID}'), "
    "size AS (SELECT c, count(DISTINCT meter_id) AS meters FROM r GROUP BY c), "
    "gap AS (SELECT * FROM (SELECT c, read_at AS a, lead(read_at) OVER (PARTITION BY c, meter_id ORDER BY read_at) AS b FROM r) "
    "  WHERE b - a > INTERVAL 24 HOUR), "
    "moment AS (SELECT c, a AS t FROM gap UNION SELECT c, b FROM gap), "
    "level AS (SELECT m.c, m.t, lead(m.t) OVER (PARTITION BY m.c ORDER BY m.t) AS u, "
    "  (SELECT count(*) FROM gap g WHERE g.c = m.c AND g.a <= m.t AND m.t < g.b) AS silent FROM moment m), "
    "bad AS (SELECT level.*, meters, row_number() OVER (PARTITION BY c ORDER BY t) AS n FROM level JOIN size USING (c)), "
    "run AS (SELECT *, n - row_number() OVER (PARTITION BY c ORDER BY t) AS k FROM bad WHERE 2 * silent > meters) "
    "SELECT c, min(t), max(u), any_value(meters), max(silent) FROM run GROUP BY c, k HAVING max(u) - min(t) >= INTERVAL 1 HOUR"
)
