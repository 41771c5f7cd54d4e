"""Headline figures as first reported, beside what they are after late files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import metrics as M
from meterlens.operators import parse
from meterlens.plans.feeds import parsed, with_feeds
from meterlens.plans.reports import SNAP, snapshots_of
from meterlens.sources import layout as L

ON_TIME_HOURS = 48  # counted from the start of the snapshot's day


def _with_lateness(lines: DataFrame) -> DataFrame:
    """Lines with ``late``; those of a folder whose name is no real date are on time."""
    due = F.unix_date(L.day_of("snapshot")).cast("long") * 86_400 + ON_TIME_HOURS * 3600
    return lines.withColumn("late", F.coalesce(F.unix_micros("file_time") > due * 1_000_000, F.lit(False)))


def _both(name: str, value: Column, total=F.sum) -> list[Column]:
    """An aggregate over all lines, and over those that came in time (NULL without any)."""
    return [total(value).alias(name), total(F.when(~F.col("late"), value)).alias(f"{name}_first")]


def late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot with a route file, the summary means of four reports: over the files that came within
    48 hours (first_value) and over all (final_value), with the late lines behind the difference.

    Both versions come from one pass: each meter's sums are built twice side by side, so the join of
    routes and readings serves both."""
    routes = _with_lateness(parsed(spark, root, "routes", SNAP, with_file_time=True))
    readings = _with_lateness(parsed(spark, root, "current", SNAP, with_file_time=True))
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    one = F.lit(1)
    meters = parse.valid(routes).groupBy("snapshot", "meter_id").agg(
        *_both("lines", one), *_both("impact", exact("impact")), *_both("vulnerability", exact("vulnerability"))
    )
    scores = parse.valid(readings).groupBy("snapshot", "meter_id").agg(*_both("readings", one), *_both("score", exact("score")))
    joined = meters.join(scores, ["snapshot", "meter_id"], "full")
    sums = []
    for v in ("", "_first"):
        routed, scored = F.col(f"lines{v}").isNotNull(), F.col(f"readings{v}").isNotNull()
        product = lambda a, b: (F.col(a + v) * F.col(b + v)).cast("decimal(38,0)")
        sums += [
            F.sum(f"lines{v}").alias(f"lines{v}"), F.sum(f"impact{v}").alias(f"impact{v}"), F.sum(f"vulnerability{v}").alias(f"vulnerability{v}"),
            F.sum(product("impact", "vulnerability")).alias(f"squares{v}"), F.count(F.when(routed, 1)).alias(f"meters{v}"),
            F.sum(product("score", "impact")).alias(f"products{v}"), F.sum(F.when(routed & scored, F.col(f"readings{v}"))).alias(f"matched{v}"),
            F.sum(f"readings{v}").alias(f"readings{v}"),
        ]
    totals = snapshots_of(routes).join(joined.groupBy("snapshot").agg(*sums), "snapshot", "left")
    zero = lambda name: F.coalesce(name, F.lit(0))
    late = lambda name: zero(name) - zero(f"{name}_first")
    items = [
        ("mean_impact", "impact", "lines", late("lines")),
        ("mean_vulnerability", "vulnerability", "lines", late("lines")),
        ("mean_vulnerability_impact", "squares", "meters", late("lines")),
        ("mean_score_impact", "products", "matched", late("lines") + late("readings")),
    ]
    rows = [
        F.struct(
            F.lit(item).alias("item"),
            M.exact_mean(F.col(f"{total}_first"), F.col(f"{n}_first")).alias("first_value"),
            M.exact_mean(F.col(total), F.col(n)).alias("final_value"),
            lines.cast("long").alias("late_lines"),
        )
        for item, total, n, lines in items
    ]
    return totals.select("snapshot", F.inline(F.array(*rows)))


# --- reference SQL ------------------------------------------------------------------------

_LATE = "coalesce(file_time > try_strptime(snapshot, '%Y%m%d') + INTERVAL 48 HOUR, false) AS late"
LATE_DATA_RESTATEMENT_SQL = with_feeds(
    f"r AS (SELECT *, {_LATE} FROM routes_v), c AS (SELECT *, {_LATE} FROM current_v), "
    "version AS (SELECT unnest([true, false]) AS final), "
    "rv AS (SELECT * FROM r, version WHERE final OR NOT late), cv AS (SELECT * FROM c, version WHERE final OR NOT late), "
    "m AS (SELECT final, snapshot, meter_id, sum(impact) AS i, sum(vulnerability) AS u FROM rv GROUP BY ALL), "
    "v AS (SELECT final, snapshot, 'mean_impact' AS item, avg(impact) AS x FROM rv GROUP BY ALL "
    "  UNION ALL SELECT final, snapshot, 'mean_vulnerability', avg(vulnerability) FROM rv GROUP BY ALL "
    "  UNION ALL SELECT final, snapshot, 'mean_vulnerability_impact', avg(i * u) FROM m GROUP BY ALL "
    "  UNION ALL SELECT final, snapshot, 'mean_score_impact', avg(score * i) FROM cv JOIN m USING (final, snapshot, meter_id) GROUP BY ALL), "
    "s AS (SELECT DISTINCT snapshot, unnest(['mean_impact', 'mean_vulnerability', 'mean_vulnerability_impact', 'mean_score_impact']) AS item "
    "  FROM routes_c WHERE snapshot IS NOT NULL) "
    "SELECT s.snapshot, s.item, max(x) FILTER (WHERE NOT final), max(x) FILTER (WHERE final), "
    "(SELECT count(*) FROM r WHERE late AND r.snapshot = s.snapshot) + CASE WHEN s.item = 'mean_score_impact' "
    "THEN (SELECT count(*) FROM c WHERE late AND c.snapshot = s.snapshot) ELSE 0 END "
    "FROM s LEFT JOIN v USING (snapshot, item) GROUP BY ALL"
)
