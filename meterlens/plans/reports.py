"""The eight network reports and the daily batch that runs them together.

A report is a typed DataFrame with columns ``snapshot`` (per-snapshot reports only),
``section``, ``item``, ``total``, ``mean``, ``source_file``, ``line_no``, ``line``, plus two
internal ordering columns used when it is written:

* ``summary``: one network-wide mean (item = its label, ``mean`` set);
* ``detail``: counts or totals per key (``item``, ``total``), in the report's order;
* ``rejects``: every invalid line (item = its feed, ``source_file``, ``line_no``, ``line``),
  ordered by feed, then source_file and line_no.

Query functions return the public columns. ``run_report`` and ``run_daily_reports`` write
reports to ``<out_root>/<job>_<yyyyMMdd-HHmmss>`` (one JSON object per row, report order),
failing rather than overwriting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import metrics as M
from meterlens.operators import parse
from meterlens.plans.feeds import FEED_CTES_SQL, parsed
from meterlens.sources import landing, sinks
from meterlens.sources import layout as L
from meterlens.session import job_folder
from meterlens.sources.sinks import SECTION_NO, SORT_KEY

SUMMARY, DETAIL, REJECTS = "summary", "detail", "rejects"

_TYPES = {
    "snapshot": "string",
    "section": "string",
    "item": "string",
    "total": "bigint",
    "mean": "double",
    "source_file": "string",
    "line_no": "int",
    "line": "string",
    SECTION_NO: "int",
    SORT_KEY: "bigint",
}


def _section(
    df: DataFrame, section: str, section_no: int, per_snapshot: bool, **cols: Column | str
) -> DataFrame:
    """Projects rows of one section onto the report columns (missing ones NULL)."""
    cols = {"section": F.lit(section), SECTION_NO: F.lit(section_no), **cols}
    if per_snapshot:
        cols.setdefault("snapshot", F.col("snapshot"))
    out = []
    for name, dtype in _TYPES.items():
        if name == "snapshot" and not per_snapshot:
            continue
        expr = cols.get(name)
        if expr is None:
            expr = F.lit(None)
        elif isinstance(expr, str):
            expr = F.col(expr)
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)


def _rejects(classified: DataFrame, feed: str, section_no: int, per_snapshot: bool) -> DataFrame:
    bad = classified.filter(F.col("reason").isNotNull())
    return _section(
        bad,
        REJECTS,
        section_no,
        per_snapshot,
        item=F.lit(feed),
        source_file="source_file",
        line_no="line_no",
        line="line",
    )


def snapshots_of(classified: DataFrame) -> DataFrame:
    """Snapshots with any line of a feed: those of its valid lines and those of its
    rejects. Both branches filter on the parsed reason, so they read the same columns as
    the feed's other consumers and all of them share one scan and one shuffle."""
    valid = classified.filter(F.col("reason").isNull()).select("snapshot")
    bad = classified.filter(F.col("reason").isNotNull()).select("snapshot")
    return valid.unionByName(bad).distinct()


def union_sections(*frames: DataFrame) -> DataFrame:
    """Concatenates report sections, keeping duplicates; order is applied when written."""
    return reduce(DataFrame.unionByName, frames)


def labelled_summary(
    df: DataFrame, label: str, mean: Column | str, per_snapshot: bool
) -> DataFrame:
    """A network-wide mean as summary rows: item = ``label``, mean set (one row per
    snapshot, or one row for flat reports). Stays a lazy DataFrame; nothing is collected."""
    return _section(df, SUMMARY, 1, per_snapshot, item=F.lit(label), mean=mean)


def union_reject_logs(
    first: DataFrame, first_feed: str, second: DataFrame, second_feed: str, per_snapshot: bool
) -> DataFrame:
    """Rejects of two feeds as one section, each labelled with its own feed and the first
    feed's lines ordered before the second's."""
    return union_sections(
        _rejects(first, first_feed, 3, per_snapshot), _rejects(second, second_feed, 4, per_snapshot)
    )


# --- report bodies over classified feeds -------------------------------------------------


def phase_report_rows(registry: DataFrame) -> DataFrame:
    """Valid registry records per snapshot and phase (phase text exact, duplicates count),
    in descending count, then the registry rejects."""
    counts = parse.valid(registry).groupBy("snapshot", "phase").agg(F.count(F.lit(1)).alias("n"))
    detail = _section(counts, DETAIL, 2, True, item="phase", total="n", **{SORT_KEY: "n"})
    return union_sections(detail, _rejects(registry, "registry", 3, True))


def impact_report_rows(routes: DataFrame) -> DataFrame:
    """Mean impact per snapshot, meters by total impact (descending, then meter id), then
    route rejects."""
    summary = routes.groupBy("snapshot").agg(
        F.avg(F.when(F.col("reason").isNull(), F.col("impact"))).alias("m")
    )
    totals = M.meter_totals(parse.valid(routes))
    return union_sections(
        labelled_summary(summary, "mean_impact", "m", True),
        _section(
            totals, DETAIL, 2, True, item="meter_id", total="total_impact",
            **{SORT_KEY: "total_impact"},
        ),
        _rejects(routes, "routes", 3, True),
    )


def vulnerability_report_rows(routes: DataFrame) -> DataFrame:
    """Mean vulnerability per snapshot, route lines per vulnerability level (highest level
    first), then route rejects."""
    summary = routes.groupBy("snapshot").agg(
        F.avg(F.when(F.col("reason").isNull(), F.col("vulnerability"))).alias("m")
    )
    levels = (
        parse.valid(routes)
        .groupBy("snapshot", "vulnerability")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return union_sections(
        labelled_summary(summary, "mean_vulnerability", "m", True),
        _section(
            levels, DETAIL, 2, True, item=F.col("vulnerability").cast("string"), total="n",
            **{SORT_KEY: "vulnerability"},
        ),
        _rejects(routes, "routes", 3, True),
    )


def band_report_rows(readings: DataFrame, feed: str, per_snapshot: bool) -> DataFrame:
    """Valid readings per score band (highest band first; empty bands give no row), then
    the feed's rejects."""
    keys = ["snapshot", "band"] if per_snapshot else ["band"]
    counts = parse.valid(readings).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return union_sections(
        _section(
            counts, DETAIL, 2, per_snapshot, item=F.col("band").cast("string"), total="n",
            **{SORT_KEY: "band"},
        ),
        _rejects(readings, feed, 3, per_snapshot),
    )


def score_impact_report_rows(
    routes: DataFrame, readings: DataFrame, reading_feed: str, per_snapshot: bool
) -> DataFrame:
    """Mean of score x the meter's total impact over matched readings (unbanded, truncated
    scores; unmatched readings are dropped), then route rejects, then reading rejects."""
    keys = ["snapshot"] if per_snapshot else []
    totals = M.meter_totals(parse.valid(routes), keys)
    sums = M.score_impact_sums(parse.valid(readings), totals, keys)
    if per_snapshot:
        snapshots = snapshots_of(routes).unionByName(snapshots_of(readings)).distinct()
        sums = snapshots.join(sums, "snapshot", "left")
    else:
        # A one-row frame even when nothing matched: the global aggregate of the sums.
        sums = sums.agg(
            F.sum("n_products").alias("n_products"), F.sum("product_sum").alias("product_sum")
        )
    mean = M.exact_mean(F.col("product_sum"), F.col("n_products"))
    return union_sections(
        labelled_summary(sums, "mean_score_impact", mean, per_snapshot),
        union_reject_logs(routes, "routes", readings, reading_feed, per_snapshot),
    )


def vulnerability_impact_report_rows(routes: DataFrame) -> DataFrame:
    """Mean over meters of total vulnerability x total impact per snapshot, then route
    rejects."""
    products = M.vulnerability_impact_products(M.meter_totals(parse.valid(routes)))
    per_snapshot = products.groupBy("snapshot").agg(
        F.sum("product").alias("s"), F.count(F.lit(1)).alias("n")
    )
    summary = snapshots_of(routes).join(per_snapshot, "snapshot", "left")
    return union_sections(
        labelled_summary(
            summary, "mean_vulnerability_impact", M.exact_mean(F.col("s"), F.col("n")), True
        ),
        _rejects(routes, "routes", 3, True),
    )


# --- feeds shared by the reports ---------------------------------------------------------


class Feeds:
    """Classified feeds for the reports, each built once and shared by every report that
    reads it."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark, self.root, self.snapshot = spark, root, snapshot
        self._cache: dict[tuple, DataFrame] = {}

    def get(self, feed: str, layouts: tuple[str, ...]) -> DataFrame:
        key = (feed, layouts)
        if key not in self._cache:
            day = self.snapshot if layouts == SNAP else None  # flat folders hold no days
            self._cache[key] = parsed(self.spark, self.root, feed, layouts, snapshot=day)
        return self._cache[key]

    def stage(self, folder: str) -> None:
        """Writes every classified feed once to ``folder`` and serves it from there, so the
        reports read a compact table instead of repeating the scan and deduplication."""
        for (feed, layouts), df in list(self._cache.items()):
            path = f"{folder}/{feed}_{'_'.join(layouts)}"
            df.write.mode("errorifexists").parquet(path)
            self._cache[(feed, layouts)] = self.spark.read.schema(df.schema).parquet(path)


SNAP, FLAT = ("snapshot",), ("flat",)

# Report name -> how to build its rows from the shared feeds, and whether it is per snapshot.
REPORTS: dict[str, tuple[Callable[[Feeds], DataFrame], bool]] = {
    "phase_report": (lambda f: phase_report_rows(f.get("registry", SNAP)), True),
    "impact_report": (lambda f: impact_report_rows(f.get("routes", SNAP)), True),
    "vulnerability_report": (lambda f: vulnerability_report_rows(f.get("routes", SNAP)), True),
    "legacy_band_report": (
        lambda f: band_report_rows(f.get("legacy", FLAT), "legacy", False),
        False,
    ),
    "current_band_report": (
        lambda f: band_report_rows(f.get("current", SNAP), "current", True),
        True,
    ),
    "legacy_score_impact_report": (
        lambda f: score_impact_report_rows(
            f.get("routes", FLAT), f.get("legacy", FLAT), "legacy", False
        ),
        False,
    ),
    "current_score_impact_report": (
        lambda f: score_impact_report_rows(
            f.get("routes", SNAP), f.get("current", SNAP), "current", True
        ),
        True,
    ),
    "vulnerability_impact_report": (
        lambda f: vulnerability_impact_report_rows(f.get("routes", SNAP)),
        True,
    ),
}


def report_rows(spark: SparkSession, root: str, job: str, snapshot: str | None = None) -> DataFrame:
    """A report with its internal ordering columns, of one snapshot when it is given."""
    build, _ = REPORTS[job]
    return build(Feeds(spark, root, snapshot))


def _public(spark: SparkSession, root: str, job: str) -> DataFrame:
    return sinks.public_columns(report_rows(spark, root, job))


def phase_report(spark: SparkSession, root: str) -> DataFrame:
    """Per registry snapshot: valid records per phase, then the invalid lines."""
    return _public(spark, root, "phase_report")


def impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per route snapshot: mean impact, meters ranked by total impact, then invalid lines."""
    return _public(spark, root, "impact_report")


def vulnerability_report(spark: SparkSession, root: str) -> DataFrame:
    """Per route snapshot: mean vulnerability, route lines per level, then invalid lines."""
    return _public(spark, root, "vulnerability_report")


def legacy_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Legacy readings per score band, then invalid legacy lines."""
    return _public(spark, root, "legacy_band_report")


def current_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: current readings per score band, then invalid reading lines."""
    return _public(spark, root, "current_band_report")


def legacy_score_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean legacy score x total impact over the flat route folder, then route and legacy
    rejects."""
    return _public(spark, root, "legacy_score_impact_report")


def current_score_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: mean current score x total impact, then route and reading rejects."""
    return _public(spark, root, "current_score_impact_report")


def vulnerability_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Per route snapshot: mean over meters of total vulnerability x total impact, then
    invalid route lines."""
    return _public(spark, root, "vulnerability_impact_report")


def run_report(
    spark: SparkSession, root: str, job: str, out_root: str, run_id: str | None = None,
    snapshot: str | None = None,
) -> str:
    """Writes one report to ``<out_root>/<job>_<run_id>`` and returns the folder. ``snapshot``
    (yyyyMMdd) limits it to one day; flat feeds hold no days and are read whole."""
    return sinks.write_timestamped_run(report_rows(spark, root, job, snapshot), out_root, job, run_id)


def _batch_rows(feeds: Feeds) -> DataFrame:
    frames = []
    for job, (build, per_snapshot) in REPORTS.items():
        rows = sinks.public_columns(build(feeds))
        if not per_snapshot:
            rows = rows.withColumn("snapshot", F.lit(None).cast("string"))
        frames.append(
            rows.select(
                F.lit(job).alias("job"),
                "snapshot", "section", "item", "total", "mean", "source_file", "line_no", "line",
            )
        )
    return union_sections(*frames)


def daily_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """All eight reports over the feeds, tagged by job.

    Each feed is classified once and the same frame feeds every report that reads it. In
    the single plan of the union, every consumer of a feed reuses one scan and one
    line-key shuffle, so no feed is read twice however many reports use it."""
    return _batch_rows(Feeds(spark, root))


def run_daily_reports(
    spark: SparkSession, root: str, out_root: str, run_id: str | None = None,
    snapshot: str | None = None,
) -> dict[str, str]:
    """Writes all eight reports, one folder per job with a shared run id; of one day's snapshot
    when it is given.

    Each feed is classified once and staged as a Parquet table in the shared checkpoint
    folder; the reports read the staged tables, so a lost executor costs a re-read, not a
    re-parse. A failing report leaves no folder of its own. The staging folder, created by
    this run, is removed at the end."""
    return _write_reports(spark, root, out_root, run_id, snapshot, list(REPORTS))


def _write_reports(
    spark: SparkSession, root: str, out_root: str, run_id: str | None, snapshot: str | None, jobs: list[str]
) -> dict[str, str]:
    run_id = run_id or sinks.utc_run_id()
    for job in jobs:
        if sinks.path_exists(spark, folder := f"{out_root.rstrip('/')}/{job}_{run_id}"):
            raise FileExistsError(f"report folder already exists: {folder}")
    feeds = Feeds(spark, root, snapshot)
    for job in jobs:
        REPORTS[job][0](feeds)
    staging = job_folder(spark, "daily_reports", f"{run_id}-{uuid.uuid4().hex[:8]}")
    written = {}
    try:
        feeds.stage(staging)
        for job in jobs:
            written[job] = sinks.write_timestamped_run(REPORTS[job][0](feeds), out_root, job, run_id)
    finally:
        sinks.discard(spark, staging)
    return written


SNAPSHOT_REPORTS = [job for job, (_, per_snapshot) in REPORTS.items() if per_snapshot]
SNAPSHOT_FEEDS = ("registry", "routes", "current")


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The last daily folder that holds a file of any feed."""
    files = [
        landing.read_landing(spark, root, L.layout(feed).table).filter(L.snapshot_match("source_file", feed)).select("source_file")
        for feed in SNAPSHOT_FEEDS
    ]
    return union_sections(*files).agg(F.max(L.snapshot_of("source_file"))).first()[0]


def run_snapshot_reports(
    spark: SparkSession, root: str, out_root: str, snapshot: str, run_id: str | None = None
) -> dict[str, str]:
    """Writes the reports that look at single days for one of them, each to ``<out_root>/<job>_<run_id>``.
    Only that day's lines are read. Nothing is written if any of the folders exists."""
    return _write_reports(spark, root, out_root, run_id, snapshot, SNAPSHOT_REPORTS)


def snapshot_report_run(spark: SparkSession, root: str, snapshot: str | None = None, out_root: str | None = None) -> DataFrame:
    """Runs the day's reports for ``snapshot`` (default: the latest one) and returns the rows that were
    written, tagged by job."""
    snapshot = snapshot or latest_snapshot(spark, root)
    columns = {"job": "string", **{name: kind for name, kind in _TYPES.items() if not name.startswith("_")}}
    if snapshot is None:
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    written = run_snapshot_reports(spark, root, out_root or job_folder(spark, "snapshot_report_run"), snapshot)
    rows = ", ".join(f"{name} {kind}" for name, kind in columns.items() if name != "job")
    return union_sections(*(
        spark.read.schema(rows).json(path).select(F.lit(job).alias("job"), *list(columns)[1:]) for job, path in written.items()
    ))


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements of each report's rows (order aside), over the feed definitions of
# meterlens.plans.feeds.FEED_CTES_SQL; tests compare the report queries with them. Each
# report is a pair (helper definitions, select) so the batch can combine them.


def _rejects_sql(cte: str, feed: str, snap: bool, where: str = "TRUE") -> str:
    s = "snapshot, " if snap else ""
    return (
        f"SELECT {s}'rejects' AS section, '{feed}' AS item, CAST(NULL AS BIGINT) AS total, "
        f"CAST(NULL AS DOUBLE) AS mean, source_file, line_no, line FROM {cte} "
        f"WHERE reason IS NOT NULL AND {where}"
    )


_REPORT_SQL_PARTS: dict[str, tuple[str, str, bool]] = {
    "phase_report": (
        "",
        "SELECT snapshot, 'detail', phase, count(*), CAST(NULL AS DOUBLE), NULL, NULL, NULL "
        "FROM registry_v GROUP BY snapshot, phase UNION ALL "
        + _rejects_sql("registry_c", "registry", True),
        True,
    ),
    "impact_report": (
        "",
        "SELECT snapshot, 'summary', 'mean_impact', CAST(NULL AS BIGINT), "
        "avg(CASE WHEN reason IS NULL THEN impact END), NULL, NULL, NULL "
        "FROM routes_c WHERE snapshot IS NOT NULL GROUP BY snapshot UNION ALL "
        "SELECT snapshot, 'detail', meter_id, CAST(sum(impact) AS BIGINT), NULL, NULL, NULL, NULL "
        "FROM routes_v GROUP BY snapshot, meter_id UNION ALL "
        + _rejects_sql("routes_c", "routes", True, "snapshot IS NOT NULL"),
        True,
    ),
    "vulnerability_report": (
        "",
        "SELECT snapshot, 'summary', 'mean_vulnerability', CAST(NULL AS BIGINT), "
        "avg(CASE WHEN reason IS NULL THEN vulnerability END), NULL, NULL, NULL "
        "FROM routes_c WHERE snapshot IS NOT NULL GROUP BY snapshot UNION ALL "
        "SELECT snapshot, 'detail', CAST(vulnerability AS VARCHAR), count(*), NULL, NULL, NULL, "
        "NULL FROM routes_v GROUP BY snapshot, vulnerability UNION ALL "
        + _rejects_sql("routes_c", "routes", True, "snapshot IS NOT NULL"),
        True,
    ),
    "legacy_band_report": (
        "",
        "SELECT 'detail', CAST(band AS VARCHAR), count(*), CAST(NULL AS DOUBLE), NULL, NULL, "
        "NULL FROM legacy_v GROUP BY band UNION ALL " + _rejects_sql("legacy_c", "legacy", False),
        False,
    ),
    "current_band_report": (
        "",
        "SELECT snapshot, 'detail', CAST(band AS VARCHAR), count(*), CAST(NULL AS DOUBLE), "
        "NULL, NULL, NULL FROM current_v GROUP BY snapshot, band UNION ALL "
        + _rejects_sql("current_c", "current", True),
        True,
    ),
    "legacy_score_impact_report": (
        "lsi_tot AS (SELECT meter_id, sum(impact) AS ti FROM routes_c "
        "            WHERE reason IS NULL AND snapshot IS NULL GROUP BY meter_id)",
        "SELECT 'summary', 'mean_score_impact', CAST(NULL AS BIGINT), "
        "CAST(sum(CAST(l.score AS HUGEINT) * t.ti) AS DOUBLE) / nullif(count(*), 0), "
        "NULL, NULL, NULL FROM legacy_v l JOIN lsi_tot t USING (meter_id) UNION ALL "
        + _rejects_sql("routes_c", "routes", False, "snapshot IS NULL")
        + " UNION ALL "
        + _rejects_sql("legacy_c", "legacy", False),
        False,
    ),
    "current_score_impact_report": (
        "csi_tot AS (SELECT snapshot, meter_id, sum(impact) AS ti FROM routes_v GROUP BY ALL), "
        "csi_snaps AS (SELECT snapshot FROM routes_c WHERE snapshot IS NOT NULL "
        "              UNION SELECT snapshot FROM current_c), "
        "csi_prod AS (SELECT c.snapshot, CAST(c.score AS HUGEINT) * t.ti AS p FROM current_v c "
        "             JOIN csi_tot t ON c.snapshot = t.snapshot AND c.meter_id = t.meter_id)",
        "SELECT s.snapshot, 'summary', 'mean_score_impact', CAST(NULL AS BIGINT), "
        "CAST(sum(p) AS DOUBLE) / nullif(count(p), 0), NULL, NULL, NULL "
        "FROM csi_snaps s LEFT JOIN csi_prod USING (snapshot) GROUP BY s.snapshot UNION ALL "
        + _rejects_sql("routes_c", "routes", True, "snapshot IS NOT NULL")
        + " UNION ALL "
        + _rejects_sql("current_c", "current", True),
        True,
    ),
    "vulnerability_impact_report": (
        "vi_m AS (SELECT snapshot, meter_id, CAST(sum(vulnerability) AS HUGEINT) * sum(impact) AS p "
        "         FROM routes_v GROUP BY ALL), "
        "vi_snaps AS (SELECT DISTINCT snapshot FROM routes_c WHERE snapshot IS NOT NULL)",
        "SELECT s.snapshot, 'summary', 'mean_vulnerability_impact', CAST(NULL AS BIGINT), "
        "CAST(sum(p) AS DOUBLE) / nullif(count(p), 0), NULL, NULL, NULL "
        "FROM vi_snaps s LEFT JOIN vi_m USING (snapshot) GROUP BY s.snapshot UNION ALL "
        + _rejects_sql("routes_c", "routes", True, "snapshot IS NOT NULL"),
        True,
    ),
}


def _report_sql(job: str) -> str:
    defs, select, _ = _REPORT_SQL_PARTS[job]
    return "WITH " + FEED_CTES_SQL + (", " + defs if defs else "") + " " + select


PHASE_REPORT_SQL = _report_sql("phase_report")
IMPACT_REPORT_SQL = _report_sql("impact_report")
VULNERABILITY_REPORT_SQL = _report_sql("vulnerability_report")
LEGACY_BAND_REPORT_SQL = _report_sql("legacy_band_report")
CURRENT_BAND_REPORT_SQL = _report_sql("current_band_report")
LEGACY_SCORE_IMPACT_REPORT_SQL = _report_sql("legacy_score_impact_report")
CURRENT_SCORE_IMPACT_REPORT_SQL = _report_sql("current_score_impact_report")
VULNERABILITY_IMPACT_REPORT_SQL = _report_sql("vulnerability_impact_report")


def _daily_report_batch_sql() -> str:
    defs = [d for d, _, _ in _REPORT_SQL_PARTS.values() if d]
    selects = []
    for job, (_, select, snap) in _REPORT_SQL_PARTS.items():
        lead = "" if snap else "CAST(NULL AS VARCHAR), "
        selects.append(f"SELECT '{job}', {lead}* FROM ({select})")
    return "WITH " + FEED_CTES_SQL + ", " + ", ".join(defs) + " " + " UNION ALL ".join(selects)


DAILY_REPORT_BATCH_SQL = _daily_report_batch_sql()
_DAY_FILES_SQL = " UNION ALL ".join(
    f"SELECT left(source_file, 8) AS day FROM {table} WHERE regexp_matches(source_file, '^[0-9]{{8}}(/[^/]+){{4}}/{name}$')"
    for table, name in (
        ("registry_lines", "ADD[^/]{5}\\.CFG"), ("route_lines", "ROU[^/]{5}\\.CFG"), ("reading_lines", "COM[^/]{5}\\.NEW")
    )
)
SNAPSHOT_REPORT_RUN_SQL = (
    f"WITH d(job, snapshot, section, item, total, mean, source_file, line_no, line) AS ({DAILY_REPORT_BATCH_SQL}) "
    f"SELECT * FROM d WHERE snapshot = (SELECT max(day) FROM ({_DAY_FILES_SQL}))"
)
