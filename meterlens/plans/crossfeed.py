"""Queries that combine registry, route and reading feeds per snapshot: meter scorecards,
network indicators, coverage gaps, per-phase and per-concentrator breakdowns, and file
delivery checks.

Readings are reduced to one row per (snapshot, meter) or (snapshot, meter, band) before
they meet the per-meter phase or impact tables, so every join is one row per key on both
sides, however many readings a single meter sends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.operators import metrics as M
from meterlens.plans.feeds import parsed, valid_feed, with_feeds
from meterlens.sources import landing
from meterlens.sources import layout as L

SNAPSHOT_FEEDS = ("registry", "routes", "current")


def _routes(spark, root):
    return valid_feed(spark, root, "routes", ("snapshot",))


def _readings(spark, root):
    return valid_feed(spark, root, "current")


def _registry(spark, root):
    return valid_feed(spark, root, "registry")


def meter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and meter present in any valid feed: phase, total impact and
    vulnerability, reading count and score statistics."""
    phase = M.meter_phase(_registry(spark, root))
    totals = M.meter_totals(_routes(spark, root)).drop("n_lines")
    stats = M.reading_stats(_readings(spark, root))
    keys = ["snapshot", "meter_id"]
    joined = phase.join(totals, keys, "full").join(stats, keys, "full")
    return joined.select(
        "snapshot",
        "meter_id",
        "phase",
        "total_impact",
        "total_vulnerability",
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        M.exact_mean(F.col("sum_score"), F.col("n_readings")).alias("mean_score"),
        "min_score",
        "max_score",
    )


def network_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot present in any snapshot-layout feed: meters registered, routed
    and reporting, mean impact, vulnerability and score, and rejected lines per feed."""

    def per_feed(feed: str, aggs: list) -> DataFrame:
        return parsed(spark, root, feed, ("snapshot",)).groupBy("snapshot").agg(*aggs)

    def ok(c):
        return F.when(F.col("reason").isNull(), F.col(c))

    bad = F.count(F.col("reason"))
    reg = per_feed(
        "registry",
        [F.countDistinct(ok("meter_id")).alias("registered"), bad.alias("registry_rejects")],
    )
    rou = per_feed(
        "routes",
        [
            F.countDistinct(ok("meter_id")).alias("routed"),
            F.avg(ok("impact")).alias("mean_impact"),
            F.avg(ok("vulnerability")).alias("mean_vulnerability"),
            bad.alias("route_rejects"),
        ],
    )
    cur = per_feed(
        "current",
        [
            F.countDistinct(ok("meter_id")).alias("reporting"),
            F.avg(ok("score")).alias("mean_score"),
            bad.alias("reading_rejects"),
        ],
    )
    joined = reg.join(rou, "snapshot", "full").join(cur, "snapshot", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "snapshot",
        F.coalesce("registered", zero).alias("registered"),
        F.coalesce("routed", zero).alias("routed"),
        F.coalesce("reporting", zero).alias("reporting"),
        "mean_impact",
        "mean_vulnerability",
        "mean_score",
        F.coalesce("registry_rejects", zero).alias("registry_rejects"),
        F.coalesce("route_rejects", zero).alias("route_rejects"),
        F.coalesce("reading_rejects", zero).alias("reading_rejects"),
    )


def unregistered_meters(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: meters of valid route or reading lines with no valid registry record
    in that snapshot, which feeds they appear in, and their reading count."""
    keys = ["snapshot", "meter_id"]
    routed = _routes(spark, root).select(*keys).distinct().withColumn("in_routes", F.lit(True))
    reading = (
        _readings(spark, root)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .withColumn("in_readings", F.lit(True))
    )
    seen = routed.join(reading, keys, "full")
    reg = _registry(spark, root).select(*keys).distinct()
    return seen.join(reg, keys, "left_anti").select(
        "snapshot",
        "meter_id",
        F.coalesce("in_routes", F.lit(False)).alias("in_routes"),
        F.coalesce("in_readings", F.lit(False)).alias("in_readings"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
    )


def concentrator_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and concentrator folder with any selected file: distinct registered,
    routed and reporting meters of its files, mean impact and mean score."""
    keys = ["snapshot", "concentrator"]

    def feed(name: str) -> DataFrame:
        return parsed(spark, root, name, ("snapshot",)).withColumn(
            "concentrator", L.concentrator_of("source_file")
        )

    def ok(c):
        return F.when(F.col("reason").isNull(), F.col(c))

    reg = feed("registry").groupBy(*keys).agg(F.countDistinct(ok("meter_id")).alias("registered"))
    rou = feed("routes").groupBy(*keys).agg(
        F.countDistinct(ok("meter_id")).alias("routed"), F.avg(ok("impact")).alias("mean_impact")
    )
    cur = feed("current").groupBy(*keys).agg(
        F.countDistinct(ok("meter_id")).alias("reporting"), F.avg(ok("score")).alias("mean_score")
    )
    zero = F.lit(0).cast("bigint")
    return (
        reg.join(rou, keys, "full")
        .join(cur, keys, "full")
        .select(
            *keys,
            F.coalesce("registered", zero).alias("registered"),
            F.coalesce("routed", zero).alias("routed"),
            F.coalesce("reporting", zero).alias("reporting"),
            "mean_impact",
            "mean_score",
        )
    )


def _with_phase(per_meter: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Adds each meter's phase in the same snapshot (NULL when unregistered)."""
    phase = M.meter_phase(_registry(spark, root))
    return per_meter.join(phase, ["snapshot", "meter_id"], "left")


def score_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and phase (NULL: unregistered meters): readings, meters, mean score."""
    stats = _with_phase(M.reading_stats(_readings(spark, root)), spark, root)
    return stats.groupBy("snapshot", "phase").agg(
        F.sum("n_readings").cast("bigint").alias("n_readings"),
        F.count(F.lit(1)).alias("n_meters"),
        M.exact_mean(F.sum("sum_score"), F.sum("n_readings")).alias("mean_score"),
    )


def vulnerability_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and phase of the route's meter: route lines, mean impact and mean
    vulnerability."""
    totals = _with_phase(M.meter_totals(_routes(spark, root)), spark, root)
    return totals.groupBy("snapshot", "phase").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        M.exact_mean(F.sum("total_impact"), F.sum("n_lines")).alias("mean_impact"),
        M.exact_mean(F.sum("total_vulnerability"), F.sum("n_lines")).alias("mean_vulnerability"),
    )


def _band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings per (snapshot, meter, band), with the meter's phase."""
    counts = (
        _readings(spark, root)
        .groupBy("snapshot", "meter_id", "band")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _with_phase(counts, spark, root)


def band_histogram_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, phase and score band: number of valid current readings."""
    return (
        _band_counts(spark, root)
        .groupBy("snapshot", "phase", "band")
        .agg(F.sum("n").cast("bigint").alias("n_readings"))
    )


def reading_band_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Reading counts rolled up over snapshot, phase and band: level 0 per all three, 1 per
    (snapshot, phase), 2 per snapshot, 3 the grand total."""
    counts = band_histogram_by_phase(spark, root)
    rolled = counts.rollup("snapshot", "phase", "band").agg(
        F.sum("n_readings").cast("bigint").alias("n_readings"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select(level.alias("level"), "snapshot", "phase", "band", "n_readings")


def score_impact_mean_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and phase: matched readings and mean of score x the meter's total
    impact. Weighted by n_products the means give the report's network mean."""
    keys = ["snapshot", "meter_id"]
    per_meter = _readings(spark, root).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("decimal(38,0)")).alias("s")
    )
    totals = M.meter_totals(_routes(spark, root)).select(*keys, "total_impact")
    matched = _with_phase(per_meter.join(totals, keys), spark, root)
    return matched.groupBy("snapshot", "phase").agg(
        F.sum("n").alias("n_products"),
        M.exact_mean(
            F.sum((F.col("s") * F.col("total_impact")).cast("decimal(38,0)")), F.sum("n")
        ).alias("mean_product"),
    )


def score_quantiles_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and phase: exact 5th, 50th and 95th percentiles of current scores (the
    smallest score with at least ceil(q x n) readings at or below it)."""
    counts = (
        _readings(spark, root)
        .groupBy("snapshot", "meter_id", "score")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_phase = _with_phase(counts, spark, root)
    q = M.exact_quantiles(
        with_phase, ["snapshot", "phase"], "score", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, "n"
    )
    return q.select(
        "snapshot", "phase", F.col("n_rows").alias("n_readings"), "p05", "p50", "p95"
    )


def low_score_high_impact_meters(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: meters whose mean score is in the lowest band (below 86) and whose total
    impact exceeds the snapshot's mean impact per valid route line."""
    routes = _routes(spark, root)
    mean_impact = routes.groupBy("snapshot").agg(F.avg("impact").alias("mean_impact"))
    totals = M.meter_totals(routes).select("snapshot", "meter_id", "total_impact")
    stats = M.reading_stats(_readings(spark, root)).select(
        "snapshot",
        "meter_id",
        M.exact_mean(F.col("sum_score"), F.col("n_readings")).alias("mean_score"),
    )
    return (
        stats.join(totals, ["snapshot", "meter_id"])
        .join(mean_impact, "snapshot")
        .filter((F.col("mean_score") < 86) & (F.col("total_impact") > F.col("mean_impact")))
        .select("snapshot", "meter_id", "mean_score", "total_impact", "mean_impact")
    )


def _snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-layout feed files with feed, snapshot, file_time, distinct lines and
    concentrator."""
    frames = []
    for feed in SNAPSHOT_FEEDS:
        spec = L.layout(feed)
        df = landing.read_landing(spark, root, spec.table)
        lines = df.filter(L.snapshot_match("source_file", feed)).select("source_file", "line_no", "file_time")
        frames.append(
            landing.by_line(lines, landing.parts_of(spark, root, spec.table))
            .groupBy("source_file")
            .agg(
                F.max("file_time").alias("file_time"),
                F.countDistinct("line_no").alias("lines"),
            )
            .select(
                F.lit(feed).alias("feed"),
                "source_file",
                L.snapshot_of("source_file").alias("snapshot"),
                "file_time",
                "lines",
                L.concentrator_of("source_file").alias("concentrator"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot-layout feed file: hours from 00:00 UTC of the day after its snapshot to
    its landing time, and whether that exceeds 24 hours."""
    files = _snapshot_files(spark, root)
    due_seconds = (F.unix_date(L.day_of("snapshot")) + 1).cast("bigint") * 86400
    hours = (F.unix_micros("file_time") / 1e6 - due_seconds) / 3600.0
    return files.select(
        "feed",
        "source_file",
        "snapshot",
        "file_time",
        hours.alias("hours_after"),
        (hours > 24).alias("late"),
    )


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per day from the earliest to the latest snapshot and per feed: files, distinct lines
    and concentrators delivered; missing when a feed has no file that day."""
    files = _snapshot_files(spark, root)
    per_day = files.groupBy("snapshot", "feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.countDistinct("concentrator").alias("concentrators"),
    )
    dates = files.select(L.day_of("snapshot").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    days = dates.select(F.explode(F.sequence("lo", "hi")).alias("d")).select(
        F.date_format("d", "yyyyMMdd").alias("snapshot"),
        F.explode(F.array(*[F.lit(f) for f in SNAPSHOT_FEEDS])).alias("feed"),
    )
    zero = F.lit(0).cast("bigint")
    return days.join(per_day, ["snapshot", "feed"], "left").select(
        "snapshot",
        "feed",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("concentrators", zero).alias("concentrators"),
        F.col("files").isNull().alias("missing"),
    )


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements over meterlens.plans.feeds.FEED_CTES_SQL; tests compare the queries
# above with them.

_PHASE = (
    "ph AS (SELECT snapshot, meter_id, arg_max(phase, (source_file, line_no)) AS phase "
    "       FROM registry_v GROUP BY ALL), "
    "rp AS (SELECT c.*, ph.phase FROM current_v c LEFT JOIN ph "
    "       ON c.snapshot = ph.snapshot AND c.meter_id = ph.meter_id) "
)
METER_SCORECARD_SQL = with_feeds(
    _PHASE + ", t AS (SELECT snapshot, meter_id, CAST(sum(impact) AS BIGINT) ti, "
    "  CAST(sum(vulnerability) AS BIGINT) tv FROM routes_v GROUP BY ALL), "
    "s AS (SELECT snapshot, meter_id, count(*) n, avg(score) m, min(score) lo, max(score) hi "
    "      FROM current_v GROUP BY ALL), "
    "k AS (SELECT snapshot, meter_id FROM ph UNION SELECT snapshot, meter_id FROM t "
    "      UNION SELECT snapshot, meter_id FROM s) "
    "SELECT k.snapshot, k.meter_id, ph.phase, ti, tv, coalesce(n, 0), m, lo, hi FROM k "
    "LEFT JOIN ph ON ph.snapshot = k.snapshot AND ph.meter_id = k.meter_id "
    "LEFT JOIN t ON t.snapshot = k.snapshot AND t.meter_id = k.meter_id "
    "LEFT JOIN s ON s.snapshot = k.snapshot AND s.meter_id = k.meter_id"
)
NETWORK_DAILY_KPIS_SQL = with_feeds(
    "a AS (SELECT snapshot, count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) r, "
    "      count(reason) rr FROM registry_c GROUP BY ALL), "
    "b AS (SELECT snapshot, count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) o, "
    "      avg(CASE WHEN reason IS NULL THEN impact END) mi, "
    "      avg(CASE WHEN reason IS NULL THEN vulnerability END) mv, count(reason) orr "
    "      FROM routes_c WHERE snapshot IS NOT NULL GROUP BY ALL), "
    "c AS (SELECT snapshot, count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) p, "
    "      avg(CASE WHEN reason IS NULL THEN score END) ms, count(reason) pr "
    "      FROM current_c GROUP BY ALL), "
    "k AS (SELECT snapshot FROM a UNION SELECT snapshot FROM b UNION SELECT snapshot FROM c) "
    "SELECT k.snapshot, coalesce(r, 0), coalesce(o, 0), coalesce(p, 0), mi, mv, ms, "
    "coalesce(rr, 0), coalesce(orr, 0), coalesce(pr, 0) FROM k LEFT JOIN a USING (snapshot) "
    "LEFT JOIN b USING (snapshot) LEFT JOIN c USING (snapshot)"
)
UNREGISTERED_METERS_SQL = with_feeds(
    "k AS (SELECT snapshot, meter_id FROM routes_v UNION SELECT snapshot, meter_id FROM current_v) "
    "SELECT snapshot, meter_id, "
    "EXISTS (SELECT 1 FROM routes_v r WHERE r.snapshot = k.snapshot AND r.meter_id = k.meter_id), "
    "EXISTS (SELECT 1 FROM current_v c WHERE c.snapshot = k.snapshot AND c.meter_id = k.meter_id), "
    "(SELECT count(*) FROM current_v c WHERE c.snapshot = k.snapshot AND c.meter_id = k.meter_id) "
    "FROM k WHERE NOT EXISTS (SELECT 1 FROM registry_v g WHERE g.snapshot = k.snapshot "
    "AND g.meter_id = k.meter_id)"
)
CONCENTRATOR_SUMMARY_SQL = with_feeds(
    "a AS (SELECT snapshot, split_part(source_file, '/', 5) AS c, "
    "      count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) r FROM registry_c GROUP BY ALL), "
    "b AS (SELECT snapshot, split_part(source_file, '/', 5) AS c, "
    "      count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) o, "
    "      avg(CASE WHEN reason IS NULL THEN impact END) mi FROM routes_c "
    "      WHERE snapshot IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT snapshot, split_part(source_file, '/', 5) AS c, "
    "      count(DISTINCT CASE WHEN reason IS NULL THEN meter_id END) p, "
    "      avg(CASE WHEN reason IS NULL THEN score END) ms FROM current_c GROUP BY ALL), "
    "k AS (SELECT snapshot, c FROM a UNION SELECT snapshot, c FROM b UNION SELECT snapshot, c FROM d) "
    "SELECT k.snapshot, k.c, coalesce(r, 0), coalesce(o, 0), coalesce(p, 0), mi, ms FROM k "
    "LEFT JOIN a USING (snapshot, c) LEFT JOIN b USING (snapshot, c) LEFT JOIN d USING (snapshot, c)"
)
SCORE_BY_PHASE_SQL = with_feeds(
    _PHASE + "SELECT snapshot, phase, count(*), count(DISTINCT meter_id), avg(score) "
    "FROM rp GROUP BY ALL"
)
VULNERABILITY_BY_PHASE_SQL = with_feeds(
    "ph AS (SELECT snapshot, meter_id, arg_max(phase, (source_file, line_no)) AS phase "
    "       FROM registry_v GROUP BY ALL) "
    "SELECT r.snapshot, ph.phase, count(*), avg(impact), avg(vulnerability) FROM routes_v r "
    "LEFT JOIN ph ON ph.snapshot = r.snapshot AND ph.meter_id = r.meter_id GROUP BY ALL"
)
BAND_HISTOGRAM_BY_PHASE_SQL = with_feeds(
    _PHASE + "SELECT snapshot, phase, band, count(*) FROM rp GROUP BY ALL"
)
READING_BAND_ROLLUP_SQL = with_feeds(
    _PHASE + "SELECT CAST(CASE grouping(snapshot, phase, band) WHEN 0 THEN 0 WHEN 1 THEN 1 "
    "WHEN 3 THEN 2 ELSE 3 END AS INTEGER), snapshot, phase, band, count(*) FROM rp "
    "GROUP BY ROLLUP (snapshot, phase, band)"
)
SCORE_IMPACT_MEAN_BY_PHASE_SQL = with_feeds(
    _PHASE + ", t AS (SELECT snapshot, meter_id, sum(impact) AS ti FROM routes_v GROUP BY ALL) "
    "SELECT rp.snapshot, rp.phase, count(*), "
    "CAST(sum(CAST(score AS HUGEINT) * ti) AS DOUBLE) / count(*) FROM rp JOIN t "
    "ON rp.snapshot = t.snapshot AND rp.meter_id = t.meter_id GROUP BY ALL"
)
SCORE_QUANTILES_BY_PHASE_SQL = with_feeds(
    _PHASE + ", o AS (SELECT snapshot, phase, score, "
    "  row_number() OVER (PARTITION BY snapshot, phase ORDER BY score) AS i, "
    "  count(*) OVER (PARTITION BY snapshot, phase) AS n FROM rp) "
    "SELECT snapshot, phase, any_value(n), min(CASE WHEN i >= ceil(0.05 * n) THEN score END), "
    "min(CASE WHEN i >= ceil(0.5 * n) THEN score END), "
    "min(CASE WHEN i >= ceil(0.95 * n) THEN score END) FROM o GROUP BY ALL"
)
LOW_SCORE_HIGH_IMPACT_METERS_SQL = with_feeds(
    "mi AS (SELECT snapshot, avg(impact) AS m FROM routes_v GROUP BY ALL), "
    "t AS (SELECT snapshot, meter_id, CAST(sum(impact) AS BIGINT) ti FROM routes_v GROUP BY ALL), "
    "s AS (SELECT snapshot, meter_id, avg(score) ms FROM current_v GROUP BY ALL) "
    "SELECT s.snapshot, s.meter_id, ms, ti, m FROM s JOIN t USING (snapshot, meter_id) "
    "JOIN mi USING (snapshot) WHERE ms < 86 AND ti > m"
)
_FILES = (
    "fl AS ("
    "SELECT 'registry' AS feed, source_file, max(file_time) ft, count(DISTINCT line_no) n FROM registry_lines "
    "WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ADD[^/]{5}\\.CFG$') GROUP BY ALL "
    "UNION ALL SELECT 'routes', source_file, max(file_time), count(DISTINCT line_no) FROM route_lines "
    "WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ROU[^/]{5}\\.CFG$') GROUP BY ALL "
    "UNION ALL SELECT 'current', source_file, max(file_time), count(DISTINCT line_no) FROM reading_lines "
    "WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/COM[^/]{5}\\.NEW$') GROUP BY ALL) "
)
LATE_FILES_SQL = with_feeds(
    _FILES + ", h AS (SELECT feed, source_file, left(source_file, 8) AS snapshot, ft, "
    "  (epoch_us(ft) / 1e6 - epoch(CAST(strptime(left(source_file, 8), '%Y%m%d') AS DATE) + 1)) / 3600.0 AS hrs "
    "  FROM fl) SELECT feed, source_file, snapshot, ft, hrs, hrs > 24 FROM h"
)
SNAPSHOT_COMPLETENESS_SQL = with_feeds(
    _FILES + ", pd AS (SELECT left(source_file, 8) AS snapshot, feed, count(*) files, "
    "  CAST(sum(n) AS BIGINT) lines, count(DISTINCT split_part(source_file, '/', 5)) conc FROM fl GROUP BY ALL), "
    "rng AS (SELECT min(CAST(strptime(snapshot, '%Y%m%d') AS DATE)) lo, "
    "        max(CAST(strptime(snapshot, '%Y%m%d') AS DATE)) hi FROM pd), "
    "days AS (SELECT strftime(d, '%Y%m%d') AS snapshot, f.feed FROM rng, "
    "  unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS g(d), "
    "  (VALUES ('registry'), ('routes'), ('current')) AS f(feed)) "
    "SELECT days.snapshot, days.feed, coalesce(files, 0), coalesce(lines, 0), coalesce(conc, 0), "
    "files IS NULL FROM days LEFT JOIN pd USING (snapshot, feed)"
)


def concentrator_late_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and concentrator over all snapshots: files delivered, files landing late
    (more than 24 hours after the day following their snapshot), the late share among files
    with a known landing time, and the mean delay in hours, to rank senders by punctuality."""
    files = late_files(spark, root).withColumn("concentrator", L.concentrator_of("source_file"))
    return files.groupBy("feed", "concentrator").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("late"), 1)).alias("late_files"),
        (F.count(F.when(F.col("late"), 1)) / F.count("late")).alias("late_share"),
        F.avg("hours_after").alias("mean_hours_after"),
    )


CONCENTRATOR_LATE_DELIVERY_SQL = with_feeds(
    _FILES + ", h AS (SELECT feed, split_part(source_file, '/', 5) AS c, "
    "  (epoch_us(ft) / 1e6 - epoch(CAST(strptime(left(source_file, 8), '%Y%m%d') AS DATE) + 1)) / 3600.0 AS hrs "
    "  FROM fl) SELECT feed, c, count(*), count(*) FILTER (WHERE hrs > 24), "
    "count(*) FILTER (WHERE hrs > 24) / count(hrs), avg(hrs) FROM h GROUP BY ALL"
)
