"""Reading queries: rankings, duplicates, silences, daily trends, the two reading formats
side by side, approximate sketches, a stratified sample and the keyed reading table.

Windows never span a snapshot or a whole meter's history: rankings come from value
distributions, and per-meter time series are cut into days, whose size is bounded by the
minutes in a day whatever the data volume.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions import fields as X
from meterlens.operators import metrics as M
from meterlens.plans.feeds import conform, valid_feed, with_feeds
from meterlens.sources import landing
from meterlens.sources import layout as L


def _readings(spark: SparkSession, root: str, with_file_time: bool = False) -> DataFrame:
    return valid_feed(spark, root, "current", with_file_time=with_file_time)


def chatty_meters(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per snapshot: meter ids ranked within ``top`` by valid readings sent (ties
    included), with their share of the snapshot's valid readings."""
    counts = (
        _readings(spark, root)
        .groupBy("snapshot", "meter_id")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    dist = M.value_ranks(counts, ["snapshot"], "n_readings", weight=None)
    # Readings per snapshot: sum over the distribution of value x meters holding it.
    totals = dist.groupBy("snapshot").agg(F.sum(F.col("n_readings") * F.col("n")).alias("_all"))
    # At most ``top`` distinct counts per snapshot: a bounded table, broadcast below.
    head = dist.filter(F.col("before") < top).select(
        "snapshot", "n_readings", (F.col("before") + 1).cast("int").alias("rank")
    )
    return (
        counts.join(F.broadcast(head), ["snapshot", "n_readings"])
        .join(totals, "snapshot")
        .select(
            "snapshot",
            "meter_id",
            "n_readings",
            (F.col("n_readings") / F.col("_all")).alias("share"),
            "rank",
        )
    )


def readings_ranked_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: every valid current reading with score_rank = 1 + readings of the
    snapshot with a higher score, delivered by score_rank, meter_id,
    source_file, line_no."""
    readings = _readings(spark, root).select(
        "snapshot", "source_file", "line_no", "meter_id", "score"
    )
    # Scores have three characters, so at most 1,100 distinct values per snapshot.
    ranked = M.rank_by_value(readings, ["snapshot"], "score", "score_rank", bounded_values=True)
    ranked = ranked.select(
        "snapshot", "source_file", "line_no", "meter_id", "score",
        F.col("score_rank").cast("bigint").alias("score_rank"),
    )
    order = ["score_rank", "meter_id", "source_file", "line_no"]
    parts = landing.parts_of(spark, root, L.CURRENT.table)
    if landing.exceeds_usual(spark, parts):
        ranked = ranked.repartitionByRange(parts, *order)
    return ranked.orderBy(*order)


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings sent more than once: same snapshot, meter, reading time (as written) and
    channel on two or more valid lines (reload copies excluded)."""
    return (
        _readings(spark, root)
        .groupBy("snapshot", "meter_id", "read_time", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("score").alias("n_distinct_scores"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def reading_gaps(spark: SparkSession, root: str, hours: float = 6.0) -> DataFrame:
    """Per meter: silences longer than ``hours`` between consecutive distinct reading times,
    all snapshots pooled.

    Gaps inside a UTC day come from a window over (meter, day); gaps across days join the
    last time of a day to the first time of the meter's next day with readings.
    """
    times = (
        _readings(spark, root)
        .filter(F.col("read_at").isNotNull())
        .select("meter_id", "read_at")
        .distinct()
        .withColumn("day", X.utc_date("read_at"))
    )
    w = Window.partitionBy("meter_id", "day").orderBy("read_at")
    within = times.select(
        "meter_id",
        F.lag("read_at").over(w).alias("gap_start"),
        F.col("read_at").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    days = times.groupBy("meter_id", "day").agg(
        F.min("read_at").alias("first"), F.max("read_at").alias("last")
    )
    wd = Window.partitionBy("meter_id").orderBy("day")
    across = days.select(
        "meter_id",
        F.lag("last").over(wd).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    gaps = within.unionByName(across)
    length = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3.6e9
    return gaps.select("meter_id", "gap_start", "gap_end", length.alias("gap_hours")).filter(
        F.col("gap_hours") > hours
    )


def meter_daily_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and UTC day with readings: count, mean score, and the mean over the
    meter's readings of that day and the six before (each reading weighs the same)."""
    daily = (
        _readings(spark, root)
        .filter(F.col("read_at").isNotNull())
        .withColumn("day", X.utc_date("read_at"))
        .groupBy("meter_id", "day")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("score").cast("bigint").alias("_s"))
    )
    w = Window.partitionBy("meter_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "meter_id",
        "day",
        "n_readings",
        (F.col("_s") / F.col("n_readings")).alias("mean_score"),
        (F.sum("_s").over(w) / F.sum("n_readings").over(w)).alias("mean_score_7d"),
    )


def legacy_current_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Meters with valid readings in both formats: counts and mean (truncated) scores of
    each, and current minus legacy mean."""
    legacy = valid_feed(spark, root, "legacy").groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_legacy"), F.avg("score").alias("mean_legacy_score")
    )
    current = _readings(spark, root).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_current"), F.avg("score").alias("mean_current_score")
    )
    return legacy.join(current, "meter_id").select(
        "meter_id",
        "n_legacy",
        "mean_legacy_score",
        "n_current",
        "mean_current_score",
        (F.col("mean_current_score") - F.col("mean_legacy_score")).alias("difference"),
    )


def unified_readings(spark: SparkSession, root: str) -> DataFrame:
    """Both reading formats in one typed table: format, snapshot (NULL for legacy),
    source_file, line_no, meter_id, value, score, band."""
    legacy = valid_feed(spark, root, "legacy").select(
        F.lit("legacy").alias("format"),
        F.lit(None).cast("string").alias("snapshot"),
        "source_file", "line_no", "meter_id", "value", "score", "band",
    )
    current = _readings(spark, root).select(
        F.lit("current").alias("format"),
        "snapshot", "source_file", "line_no", "meter_id",
        F.col("score").cast("double").alias("value"), "score", "band",
    )
    return legacy.unionByName(current)


UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("band", T.IntegerType()),
    ]
)


def write_unified_readings(spark: SparkSession, root: str, path: str) -> None:
    """Writes both reading formats as one Parquet table with the declared schema,
    partitioned by format."""
    table = conform(unified_readings(spark, root), UNIFIED_SCHEMA)
    table.write.mode("errorifexists").partitionBy("format").parquet(path)


def band_format_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per score band present in either format: legacy and current reading counts and each
    format's share of its own valid readings."""
    legacy = valid_feed(spark, root, "legacy").groupBy("band").agg(
        F.count(F.lit(1)).alias("legacy_readings")
    )
    current = _readings(spark, root).groupBy("band").agg(F.count(F.lit(1)).alias("current_readings"))
    both = legacy.join(current, "band", "full").select(
        "band",
        F.coalesce("legacy_readings", F.lit(0)).cast("bigint").alias("legacy_readings"),
        F.coalesce("current_readings", F.lit(0)).cast("bigint").alias("current_readings"),
    )
    everything = Window.partitionBy()
    lt = F.sum("legacy_readings").over(everything)
    ct = F.sum("current_readings").over(everything)
    return both.select(
        "band",
        "legacy_readings",
        "current_readings",
        F.when(lt > 0, F.col("legacy_readings") / lt).alias("legacy_share"),
        F.when(ct > 0, F.col("current_readings") / ct).alias("current_share"),
    )


def approx_distinct_meters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per snapshot and feed: an estimate of distinct meter ids with valid lines (HyperLogLog++
    with relative standard deviation ``rsd``)."""
    frames = [
        valid_feed(spark, root, feed, ("snapshot",)).select(
            "snapshot", F.lit(feed).alias("feed"), "meter_id"
        )
        for feed in ("registry", "routes", "current")
    ]
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("snapshot", "feed")
        .agg(F.approx_count_distinct("meter_id", rsd).cast("double").alias("approx_meters"))
    )


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per snapshot: exact reading count and approximate 5th, 50th and 95th score
    percentiles (rank error about n / ``accuracy``)."""
    q = F.percentile_approx("score", [0.05, 0.5, 0.95], accuracy)
    return (
        _readings(spark, root)
        .groupBy("snapshot")
        .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
        .select(
            "snapshot",
            "n_readings",
            F.col("_q")[0].cast("int").alias("p05"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p95"),
        )
    )


def stratified_reading_sample(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A ``fraction`` sample of valid current readings per (snapshot, band) stratum: each
    stratum keeps round(fraction x n) readings (at least one), every reading with equal
    chance, the same rows for the same seed.

    Each reading gets a seeded hash of its (source_file, line_no). A first pass keeps
    readings whose hash falls below a per-stratum bound set a few standard deviations above
    the target, so only about ``fraction`` of a stratum reaches the window that keeps the
    lowest hashes, however large the stratum.
    """
    readings = _readings(spark, root).select(
        "snapshot", "band", "source_file", "line_no", "meter_id", "score"
    )
    u = (
        F.pmod(F.xxhash64(F.lit(seed), "source_file", "line_no"), F.lit(1 << 53)).cast("double")
        / float(1 << 53)
    )
    strata = readings.groupBy("snapshot", "band").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("_n"))).cast("bigint")
    bound = F.least(F.lit(1.0), (k + 10 + 6 * F.sqrt(k)) / F.col("_n"))
    strata = strata.select("snapshot", "band", k.alias("_k"), bound.alias("_p"))
    # One row per (snapshot, band): bands come from three-character scores, so the strata
    # table is bounded by snapshots x 1,100 and is broadcast to the skewed readings.
    candidates = readings.withColumn("_u", u).join(F.broadcast(strata), ["snapshot", "band"]).filter(
        F.col("_u") < F.col("_p")
    )
    w = Window.partitionBy("snapshot", "band").orderBy("_u", "source_file", "line_no")
    return (
        candidates.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= F.col("_k"))
        .select("snapshot", "band", "source_file", "line_no", "meter_id", "score")
    )


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements over meterlens.plans.feeds.FEED_CTES_SQL; tests compare the queries
# above with them.

CHATTY_METERS_SQL = with_feeds(
    "c AS (SELECT snapshot, meter_id, count(*) n FROM current_v GROUP BY ALL), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY snapshot ORDER BY n DESC) AS INTEGER) rk, "
    "      n / sum(n) OVER (PARTITION BY snapshot) sh FROM c) "
    "SELECT snapshot, meter_id, n, sh, rk FROM r WHERE rk <= 10"
)
READINGS_RANKED_BY_SCORE_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, source_file, line_no, meter_id, score, "
    "rank() OVER (PARTITION BY snapshot ORDER BY score DESC) FROM current_v"
)
DUPLICATE_READINGS_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, meter_id, read_time, channel, count(*), "
    "count(DISTINCT score), min(score), max(score) FROM current_v GROUP BY ALL HAVING count(*) >= 2"
)
READING_GAPS_SQL = with_feeds(
    "t AS (SELECT DISTINCT meter_id, read_at FROM current_v WHERE read_at IS NOT NULL), "
    "g AS (SELECT meter_id, lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) s, "
    "      read_at e FROM t) "
    "SELECT meter_id, s, e, (epoch_us(e) - epoch_us(s)) / 3.6e9 h FROM g "
    "WHERE s IS NOT NULL AND (epoch_us(e) - epoch_us(s)) / 3.6e9 > 6"
)
METER_DAILY_SCORE_TREND_SQL = with_feeds(
    "d AS (SELECT meter_id, CAST(read_at AS DATE) AS day, count(*) n, sum(score) s "
    "      FROM current_v WHERE read_at IS NOT NULL GROUP BY ALL) "
    "SELECT meter_id, day, n, s / n, "
    "sum(s) OVER w / sum(n) OVER w FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY day "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"
)
LEGACY_CURRENT_CONSISTENCY_SQL = with_feeds(
    "l AS (SELECT meter_id, count(*) nl, avg(score) ml FROM legacy_v GROUP BY ALL), "
    "c AS (SELECT meter_id, count(*) nc, avg(score) mc FROM current_v GROUP BY ALL) "
    "SELECT meter_id, nl, ml, nc, mc, mc - ml FROM l JOIN c USING (meter_id)"
)
UNIFIED_READINGS_SQL = with_feeds(
    "x AS (SELECT 1) SELECT 'legacy', NULL, source_file, line_no, meter_id, value, score, band "
    "FROM legacy_v UNION ALL SELECT 'current', snapshot, source_file, line_no, meter_id, "
    "CAST(score AS DOUBLE), score, band FROM current_v"
)
BAND_FORMAT_COMPARISON_SQL = with_feeds(
    "l AS (SELECT band, count(*) n FROM legacy_v GROUP BY ALL), "
    "c AS (SELECT band, count(*) n FROM current_v GROUP BY ALL) "
    "SELECT coalesce(l.band, c.band), coalesce(l.n, 0), coalesce(c.n, 0), "
    "coalesce(l.n, 0) / (SELECT sum(n) FROM l), coalesce(c.n, 0) / (SELECT sum(n) FROM c) "
    "FROM l FULL JOIN c USING (band)"
)


def approx_chatty_meters(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Per snapshot: meter ids sending about ``min_share`` of the snapshot's valid readings or
    more, estimated in bounded memory. Estimates are within a quarter of ``min_share``."""
    most = int(1 / (0.75 * min_share)) + 1  # no more ids can reach the share that is reported
    counts = _readings(spark, root).groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(meter_id, {most}, {int(40 / min_share)})").alias("top")
    )
    return counts.select("snapshot", "n", F.explode("top").alias("t")).filter(
        F.col("t.count") >= 0.75 * min_share * F.col("n")
    ).select("snapshot", F.col("t.item").alias("meter_id"), F.col("t.count").alias("est_readings"))
