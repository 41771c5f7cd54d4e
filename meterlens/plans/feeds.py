"""Typed feeds, reject logs and control totals.

Every query here reads the landing tables under ``root`` (``<root>/<table>.parquet``),
selects the exact feed layout, removes reload copies and classifies each line once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators import parse
from meterlens.sources import landing
from meterlens.sources import layout as L
from meterlens.sources import sinks

# Layouts each feed is read from.
FEED_LAYOUTS = {
    "registry": ("snapshot",),
    "routes": ("snapshot", "flat"),
    "current": ("snapshot",),
    "legacy": ("flat",),
}


def parsed(
    spark: SparkSession,
    root: str,
    feed: str,
    layouts: tuple[str, ...] | None = None,
    with_file_time: bool = False,
    snapshot: str | None = None,
) -> DataFrame:
    """Classified lines of one feed (valid and invalid) from its exact layout, of one snapshot
    when it is given."""
    lines = landing.feed_lines(
        spark, root, feed, layouts or FEED_LAYOUTS[feed], with_file_time=with_file_time, snapshot=snapshot
    )
    return parse.classify(lines, feed)


def valid_feed(spark: SparkSession, root: str, feed: str, layouts=None, with_file_time=False):
    return parse.valid(parsed(spark, root, feed, layouts, with_file_time))


# Declared output schemas of the typed tables.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("n_fields", T.IntegerType()),
    ]
)
ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("nodes", T.ArrayType(T.StringType())),
        T.StructField("impact", T.IntegerType()),
        T.StructField("vulnerability", T.IntegerType()),
    ]
)
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("band", T.IntegerType()),
    ]
)
LEGACY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects and casts a frame to a declared schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def registry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every valid registry record of every snapshot with meter id, phase and fields."""
    return conform(valid_feed(spark, root, "registry"), REGISTRY_SCHEMA)


def route_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every valid route line from snapshot and flat folders (snapshot NULL for flat)."""
    return conform(valid_feed(spark, root, "routes"), ROUTE_SCHEMA)


def current_reading_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every valid current-format reading with reading time, channel, score and band."""
    return conform(valid_feed(spark, root, "current"), CURRENT_SCHEMA)


def legacy_reading_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every valid legacy reading with value, truncated score and band."""
    return conform(valid_feed(spark, root, "legacy", with_file_time=True), LEGACY_SCHEMA)


def write_typed_tables(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Writes the typed registry, route and current tables partitioned by snapshot, the
    legacy table, and the quarantine; returns their paths."""
    out = out_root.rstrip("/")
    paths = {
        "registry": f"{out}/registry",
        "routes": f"{out}/routes",
        "current": f"{out}/current",
        "legacy": f"{out}/legacy",
        "quarantine": f"{out}/quarantine",
    }
    sinks.write_partitioned_table(registry_parse(spark, root), paths["registry"])
    sinks.write_partitioned_table(route_parse(spark, root), paths["routes"])
    sinks.write_partitioned_table(current_reading_parse(spark, root), paths["current"])
    legacy_reading_parse(spark, root).write.mode("errorifexists").parquet(paths["legacy"])
    feed_reject_log(spark, root).write.mode("errorifexists").partitionBy("feed").parquet(
        paths["quarantine"]
    )
    return paths


def all_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines of all four feeds with feed, reason and snapshot."""
    frames = [
        parse.rejects(parsed(spark, root, feed), feed) for feed in L.FEED_ORDER
    ]
    return reduce(DataFrame.unionByName, frames)


def feed_reject_log(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: one row per invalid line of any feed, labelled with feed and reason
    ('bad_number' when shape passes but the number does not, else 'bad_shape')."""
    return conform(all_rejects(spark, root), REJECT_SCHEMA)


def _outcomes(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Per-line outcome of a feed's selected files, before removing reload copies."""
    spec = L.layout(feed)
    raw = landing.read_landing(spark, root, spec.table).select(
        "source_file", "line_no", "line"
    )
    selected = raw.filter(L.selection("source_file", feed, FEED_LAYOUTS[feed]))
    # Count rows per line key while the copies collapse. Copies are identical rows, so the
    # line can be part of the key, which keeps this a hash aggregation.
    per_line = (
        landing.by_line(selected, landing.parts_of(spark, root, spec.table))
        .groupBy("source_file", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("snapshot", L.snapshot_of("source_file"))
    )
    return parse.classify(per_line, feed).select(
        F.lit(feed).alias("feed"), "source_file", "line_no", "copies", "reason", "snapshot"
    )


def feed_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per feed file: distinct lines, rows repeated by reloads, and valid,
    bad_shape and bad_number lines. valid + bad_shape + bad_number = lines."""
    outcomes = reduce(DataFrame.unionByName, [_outcomes(spark, root, f) for f in L.FEED_ORDER])
    return outcomes.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason") == "bad_shape", 1)).alias("bad_shape"),
        F.count(F.when(F.col("reason") == "bad_number", 1)).alias("bad_number"),
    )


def reject_rate_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Feed files whose share of rejected lines exceeds five percent."""
    rec = feed_line_reconciliation(spark, root)
    rejects = F.col("bad_shape") + F.col("bad_number")
    return rec.select(
        "feed",
        "source_file",
        "lines",
        rejects.alias("rejects"),
        (rejects / F.col("lines")).alias("reject_rate"),
    ).filter(F.col("reject_rate") > 0.05)


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, snapshot and reason: rejected lines, files, and the line of the reject
    with the smallest (source_file, line_no)."""
    return (
        all_rejects(spark, root)
        .groupBy("feed", "snapshot", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("source_file").alias("n_files"),
            F.min_by("line", F.struct("source_file", "line_no")).alias("example_line"),
        )
    )


def snapshot_file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every landing table with the feed and snapshot a layout-exact scan
    reads it as (NULL: not read) and its distinct line count."""
    frames = [landing.tagged_files(spark, root, L.layout(f).table) for f in L.FEED_ORDER]
    return reduce(DataFrame.unionByName, frames)


def reload_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    """All landing tables with reload copies removed: one row per (source_file, line_no)."""
    frames = []
    for feed in L.FEED_ORDER:
        table = L.layout(feed).table
        df = landing.read_landing(spark, root, table)
        frames.append(
            landing.drop_reload_copies(df, landing.parts_of(spark, root, table)).select(
                F.lit(table).alias("table_name"), "source_file", "line_no", "line", "file_time"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def write_cleaned_tables(spark: SparkSession, root: str, out_root: str) -> None:
    """Writes each landing table without reload copies, keeping the input schema."""
    for feed in L.FEED_ORDER:
        table = L.layout(feed).table
        df = landing.read_landing(spark, root, table)
        landing.drop_reload_copies(df, landing.parts_of(spark, root, table)).write.mode("errorifexists").parquet(
            landing.table_path(out_root, table)
        )


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements over the landing tables (registered as views under their table names)
# that state the feed rules independently of the Spark code; tests compare the queries
# with them. FEED_CTES_SQL defines, for each feed, the selected lines once each with
# their snapshot, reason and typed values: registry_c, routes_c, current_c, legacy_c.
FEED_CTES_SQL = r"""
registry_l AS (
  SELECT source_file, line_no, any_value(line) AS line, any_value(file_time) AS file_time,
         regexp_extract(source_file, '^([0-9]{8})/', 1) AS snapshot
  FROM registry_lines
  WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ADD[^/]{5}\.CFG$')
  GROUP BY source_file, line_no
),
registry_c AS (
  SELECT *, CASE WHEN f IS NULL OR len(f) NOT IN (5, 7) THEN 'bad_shape' END AS reason,
         f[1] AS meter_id, f[4] AS phase, CAST(len(f) AS INTEGER) AS n_fields
  FROM (SELECT *, string_split(line, ';') AS f FROM registry_l)
),
routes_l AS (
  SELECT source_file, line_no, any_value(line) AS line, any_value(file_time) AS file_time,
         CASE WHEN regexp_matches(source_file, '^[0-9]{8}/')
              THEN regexp_extract(source_file, '^([0-9]{8})/', 1) END AS snapshot
  FROM route_lines
  WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ROU[^/]{5}\.CFG$')
     OR regexp_matches(source_file, '^ROU/[^/]*\.CFG$')
  GROUP BY source_file, line_no
),
routes_c AS (
  SELECT *, CASE WHEN f IS NULL OR NOT list_bool_and(list_transform(f, lambda x: length(x) = 13))
                 THEN 'bad_shape' END AS reason,
         f[1] AS meter_id, f AS nodes, CAST(len(f) - 1 AS INTEGER) AS impact,
         CAST(len(f) AS INTEGER) AS vulnerability
  FROM (SELECT *, string_split(line, ';') AS f FROM routes_l)
),
current_l AS (
  SELECT source_file, line_no, any_value(line) AS line, any_value(file_time) AS file_time,
         regexp_extract(source_file, '^([0-9]{8})/', 1) AS snapshot
  FROM reading_lines
  WHERE regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/COM[^/]{5}\.NEW$')
  GROUP BY source_file, line_no
),
current_c AS (
  SELECT *,
         CASE WHEN f IS NULL OR len(f) <> 4 OR length(f[1]) <> 13 OR length(f[4]) <> 3
              THEN 'bad_shape'
              WHEN NOT regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') THEN 'bad_number' END AS reason,
         f[1] AS meter_id, f[2] AS read_time, f[3] AS channel,
         CASE WHEN regexp_matches(f[2], '^[0-9]{12}$') THEN try_strptime(f[2], '%Y%m%d%H%M') END
           AS read_at,
         try_cast(f[4] AS INTEGER) AS score,
         CASE WHEN try_cast(f[4] AS INTEGER) < 86 THEN 85 ELSE try_cast(f[4] AS INTEGER) END AS band
  FROM (SELECT *, string_split(line, ';') AS f FROM current_l)
),
legacy_l AS (
  SELECT source_file, line_no, any_value(line) AS line, any_value(file_time) AS file_time,
         CAST(NULL AS VARCHAR) AS snapshot
  FROM legacy_lines
  WHERE regexp_matches(source_file, '^COM/[^/]*\.TXT$')
  GROUP BY source_file, line_no
),
legacy_p AS (
  SELECT *, CASE WHEN p IS NOT NULL AND len(p) = 2 AND length(p[2]) IN (7, 8)
                 THEN left(p[2], length(p[2]) - 2) END AS num
  FROM (SELECT *, string_split(line, '(') AS p FROM legacy_l)
),
legacy_c AS (
  SELECT *,
         CASE WHEN num IS NULL THEN 'bad_shape'
              WHEN NOT regexp_matches(num, '^ *[+-]?[0-9]*\.?[0-9]* *$')
                   OR try_cast(num AS DOUBLE) IS NULL THEN 'bad_number' END AS reason,
         left(p[1], 13) AS meter_id,
         try_cast(num AS DOUBLE) AS value,
         CAST(trunc(try_cast(num AS DOUBLE)) AS INTEGER) AS score,
         CASE WHEN CAST(trunc(try_cast(num AS DOUBLE)) AS INTEGER) < 86 THEN 85
              ELSE CAST(trunc(try_cast(num AS DOUBLE)) AS INTEGER) END AS band
  FROM legacy_p
),
registry_v AS (SELECT * FROM registry_c WHERE reason IS NULL),
routes_v AS (SELECT * FROM routes_c WHERE reason IS NULL AND snapshot IS NOT NULL),
current_v AS (SELECT * FROM current_c WHERE reason IS NULL),
legacy_v AS (SELECT * FROM legacy_c WHERE reason IS NULL),
all_rejects AS (
  SELECT 'registry' AS feed, reason, snapshot, source_file, line_no, line FROM registry_c WHERE reason IS NOT NULL
  UNION ALL SELECT 'routes', reason, snapshot, source_file, line_no, line FROM routes_c WHERE reason IS NOT NULL
  UNION ALL SELECT 'current', reason, snapshot, source_file, line_no, line FROM current_c WHERE reason IS NOT NULL
  UNION ALL SELECT 'legacy', reason, snapshot, source_file, line_no, line FROM legacy_c WHERE reason IS NOT NULL
)
"""


def with_feeds(body: str) -> str:
    """A statement over the feed definitions above."""
    return "WITH " + FEED_CTES_SQL + ", " + body


REGISTRY_PARSE_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, source_file, line_no, meter_id, phase, f AS fields, n_fields "
    "FROM registry_v"
)
ROUTE_PARSE_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, source_file, line_no, meter_id, nodes, impact, vulnerability "
    "FROM routes_c WHERE reason IS NULL"
)
CURRENT_READING_PARSE_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, source_file, line_no, meter_id, read_at, channel, score, band "
    "FROM current_v"
)
LEGACY_READING_PARSE_SQL = with_feeds(
    "x AS (SELECT 1) SELECT source_file, line_no, meter_id, value, score, band, file_time "
    "FROM legacy_v"
)
FEED_REJECT_LOG_SQL = with_feeds(
    "x AS (SELECT 1) SELECT feed, reason, source_file, line_no, line FROM all_rejects"
)

_OUTCOMES = (
    "oc AS (SELECT 'registry' AS feed, source_file, line_no, reason, snapshot FROM registry_c "
    "UNION ALL SELECT 'routes', source_file, line_no, reason, snapshot FROM routes_c "
    "UNION ALL SELECT 'current', source_file, line_no, reason, snapshot FROM current_c "
    "UNION ALL SELECT 'legacy', source_file, line_no, reason, snapshot FROM legacy_c), "
    "rw AS (SELECT source_file, count(*) AS n FROM ("
    "  SELECT source_file FROM registry_lines UNION ALL SELECT source_file FROM route_lines "
    "  UNION ALL SELECT source_file FROM reading_lines UNION ALL SELECT source_file FROM legacy_lines) "
    "  GROUP BY source_file), "
    "rec AS (SELECT feed, source_file, count(*) AS lines, "
    "  count(*) FILTER (WHERE reason IS NULL) AS valid, "
    "  count(*) FILTER (WHERE reason = 'bad_shape') AS bad_shape, "
    "  count(*) FILTER (WHERE reason = 'bad_number') AS bad_number FROM oc GROUP BY ALL) "
)
FEED_LINE_RECONCILIATION_SQL = with_feeds(
    _OUTCOMES + "SELECT feed, source_file, lines, rw.n - lines, valid, bad_shape, bad_number "
    "FROM rec JOIN rw USING (source_file)"
)
REJECT_RATE_BY_FILE_SQL = with_feeds(
    _OUTCOMES + "SELECT feed, source_file, lines, bad_shape + bad_number, "
    "(bad_shape + bad_number) / lines FROM rec WHERE (bad_shape + bad_number) / lines > 0.05"
)
REJECT_REASON_SUMMARY_SQL = with_feeds(
    "x AS (SELECT 1) SELECT feed, snapshot, reason, count(*), count(DISTINCT source_file), "
    "arg_min(line, (source_file, line_no)) FROM all_rejects GROUP BY ALL"
)
_FILE_FEEDS = [
    ("registry_lines", "CASE WHEN regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ADD[^/]{5}\\.CFG$') THEN 'registry' END"),
    ("route_lines", "CASE WHEN regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/ROU[^/]{5}\\.CFG$') "
                    "OR regexp_matches(source_file, '^ROU/[^/]*\\.CFG$') THEN 'routes' END"),
    ("reading_lines", "CASE WHEN regexp_matches(source_file, '^[0-9]{8}/[^/]+/[^/]+/[^/]+/[^/]+/COM[^/]{5}\\.NEW$') THEN 'current' END"),
    ("legacy_lines", "CASE WHEN regexp_matches(source_file, '^COM/[^/]*\\.TXT$') THEN 'legacy' END"),
]
SNAPSHOT_FILE_SELECTION_SQL = " UNION ALL ".join(
    f"SELECT '{t}', source_file, f, CASE WHEN f IS NOT NULL AND regexp_matches(source_file, "
    f"'^[0-9]{{8}}/') THEN left(source_file, 8) END, n FROM (SELECT source_file, {expr} AS f, "
    f"count(DISTINCT line_no) AS n FROM {t} GROUP BY source_file)"
    for t, expr in _FILE_FEEDS
)
RELOAD_DUPLICATE_REMOVAL_SQL = " UNION ALL ".join(
    f"SELECT '{t}', source_file, line_no, any_value(line), any_value(file_time) FROM {t} "
    "GROUP BY source_file, line_no"
    for t, _ in _FILE_FEEDS
)
