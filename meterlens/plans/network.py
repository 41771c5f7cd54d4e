"""Route and relay-network queries: per-meter impact and vulnerability, rankings, loops,
repeaters, route changes between snapshots, and score x impact joins.

Route lines list a meter followed by the meters that relay for it, nearest first. Only the
first id of a line earns impact; later ids are the line's repeaters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.functions import fields as X
from meterlens.operators import graph as G
from meterlens.operators import metrics as M
from meterlens.operators import skew
from meterlens.plans.feeds import valid_feed, with_feeds
from meterlens.sources import layout as L

SNAP = ("snapshot",)
FLAT = ("flat",)


def snapshot_routes(spark: SparkSession, root: str) -> DataFrame:
    return valid_feed(spark, root, "routes", SNAP)


def snapshot_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and meter: total_impact, total_vulnerability, n_lines."""
    return M.meter_totals(snapshot_routes(spark, root))


def vulnerability_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Per route snapshot: each meter's total vulnerability and line count, ranked highest
    first (ties share a rank)."""
    totals = snapshot_totals(spark, root)
    ranked = M.rank_by_value(totals, ["snapshot"], "total_vulnerability")
    return ranked.select(
        "snapshot", "meter_id", "total_vulnerability", "n_lines", F.col("rank").cast("int")
    )


def vulnerability_impact_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Per route snapshot and meter: total vulnerability, total impact and their exact
    product."""
    products = M.vulnerability_impact_products(snapshot_totals(spark, root))
    return products.select(
        "snapshot", "meter_id", "total_vulnerability", "total_impact", "product"
    )


def top_impact_meters(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per snapshot: meters whose rank by total impact is within ``top`` (ties at the cut
    included). Only the head of the value distribution is joined back to the meters."""
    totals = snapshot_totals(spark, root)
    head = (
        M.value_ranks(totals, ["snapshot"], "total_impact")
        .filter(F.col("before") < top)
        .select("snapshot", "total_impact", (F.col("before") + 1).cast("int").alias("rank"))
    )
    # At most ``top`` distinct totals per snapshot: a bounded table, broadcast to the meters.
    return totals.join(F.broadcast(head), ["snapshot", "total_impact"]).select(
        "snapshot", "meter_id", "total_impact", "rank"
    )


def impact_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: each meter's total impact with percent_rank (meters with a smaller
    total / (meters - 1), 0 for a lone meter) and cume_dist (meters with a total not larger
    / meters)."""
    totals = snapshot_totals(spark, root)
    dist = M.value_ranks(totals, ["snapshot"], "total_impact", descending=False)
    n = F.col("group_n")
    pr = F.when(n > 1, F.col("before") / (n - 1)).otherwise(F.lit(0.0))
    cd = (F.col("before") + F.col("n")) / n
    dist = dist.select("snapshot", "total_impact", pr.alias("percent_rank"), cd.alias("cume_dist"))
    return totals.join(dist, ["snapshot", "total_impact"]).select(
        "snapshot", "meter_id", "total_impact", "percent_rank", "cume_dist"
    )


def ordered_positions(
    df: DataFrame, part: list[str], value: str, tie: str, bucket_chars: int = 9
) -> DataFrame:
    """Adds ``position`` (1-based place by ``value`` descending, then ``tie`` ascending) and
    ``running`` (sum of ``value`` over positions 1..position) within each ``part`` group.

    No window spans a whole group: places among larger values come from the value
    distribution; places among equal values are counted per prefix bucket of ``tie`` (the
    prefix keeps the order), offset by the sizes of earlier buckets.
    """
    dist = M.value_ranks(df, part, value)
    totals_ahead = Window.partitionBy(*part).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    dist = dist.withColumn(
        "sum_before",
        F.coalesce(F.sum(F.col(value) * F.col("n")).over(totals_ahead), F.lit(0)),
    )
    bucket = F.substring(F.col(tie), 1, bucket_chars)
    with_bucket = df.withColumn("_bucket", bucket)
    bucket_sizes = with_bucket.groupBy(*part, value, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn")
    )
    earlier = Window.partitionBy(*part, value).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sizes = bucket_sizes.withColumn(
        "_boff", F.coalesce(F.sum("_bn").over(earlier), F.lit(0))
    )
    within = Window.partitionBy(*part, value, "_bucket").orderBy(F.col(tie))
    placed = with_bucket.withColumn("_rn", F.row_number().over(within))
    joined = placed.join(bucket_sizes.drop("_bn"), part + [value, "_bucket"]).join(
        dist.select(*part, value, "before", "sum_before", "group_n"), part + [value]
    )
    tie_place = F.col("_boff") + F.col("_rn")
    return joined.select(
        *df.columns,
        (F.col("before") + tie_place).alias("position"),
        (F.col("sum_before") + F.col(value) * tie_place).alias("running"),
    )


def impact_pareto_share(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: meters in order of total impact (descending, then meter id) with the
    running share of the snapshot's total impact (NULL when that total is 0)."""
    totals = snapshot_totals(spark, root).select("snapshot", "meter_id", "total_impact")
    placed = ordered_positions(totals, ["snapshot"], "total_impact", "meter_id")
    grand = totals.groupBy("snapshot").agg(F.sum("total_impact").alias("_all"))
    return placed.join(grand, "snapshot").select(
        "snapshot",
        "meter_id",
        "total_impact",
        F.col("position").cast("bigint").alias("position"),
        F.when(F.col("_all") != 0, F.col("running") / F.col("_all")).alias("cumulative_share"),
    )


def multi_route_meters(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: meters with two or more valid route lines (their summed impact is
    inflated), with distinct route texts and the impact range."""
    routes = snapshot_routes(spark, root)
    return (
        routes.groupBy("snapshot", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("line").alias("n_distinct_routes"),
            F.min("impact").alias("min_impact"),
            F.max("impact").alias("max_impact"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def route_loops(spark: SparkSession, root: str) -> DataFrame:
    """Valid route lines (snapshot and flat folders) in which an id appears more than once:
    field count, distinct fields, and whether the meter reappears after itself."""
    routes = valid_feed(spark, root, "routes", ("snapshot", "flat"))
    n = F.size("nodes")
    return (
        routes.select(
            "snapshot",
            "source_file",
            "line_no",
            "meter_id",
            n.alias("n_fields"),
            F.size(F.array_distinct("nodes")).alias("n_distinct"),
            F.array_contains(F.slice("nodes", 2, n), F.col("meter_id")).alias("self_loop"),
        )
        .filter(F.col("n_distinct") < F.col("n_fields"))
    )


def relay_links(routes: DataFrame) -> DataFrame:
    """One row per valid route line and distinct id in its fields 2 onward: snapshot,
    repeater_id, meter_id, source_file, line_no."""
    relays = F.array_distinct(F.slice("nodes", 2, F.size("nodes")))
    return routes.select(
        "snapshot", "meter_id", "source_file", "line_no", F.explode(relays).alias("repeater_id")
    )


def repeater_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: for every id relaying for others, the distinct meters and the route
    lines that depend on it, and whether it is itself the meter of a valid line."""
    routes = snapshot_routes(spark, root)
    deps = relay_links(routes).groupBy("snapshot", "repeater_id").agg(
        F.countDistinct("meter_id").alias("dependent_meters"),
        F.count(F.lit(1)).alias("dependent_lines"),
    )
    meters = routes.select("snapshot", F.col("meter_id").alias("repeater_id")).distinct()
    meters = meters.withColumn("is_meter", F.lit(True))
    return deps.join(meters, ["snapshot", "repeater_id"], "left").select(
        "snapshot",
        "repeater_id",
        "dependent_meters",
        "dependent_lines",
        F.coalesce("is_meter", F.lit(False)).alias("is_meter"),
    )


def registered_meters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (snapshot, meter_id) of valid registry records."""
    return valid_feed(spark, root, "registry").select("snapshot", "meter_id").distinct()


def orphan_repeaters(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: ids relaying in valid routes with no valid registry record in that
    snapshot, and the route lines listing them."""
    links = relay_links(snapshot_routes(spark, root))
    counts = links.groupBy("snapshot", "repeater_id").agg(
        F.count(F.lit(1)).alias("dependent_lines")
    )
    reg = registered_meters(spark, root).withColumnRenamed("meter_id", "repeater_id")
    return counts.join(reg, ["snapshot", "repeater_id"], "left_anti")


def meters_without_route(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: registered meters with no valid route line of their own, with the
    number of valid route lines in which they relay."""
    routes = snapshot_routes(spark, root)
    own = routes.select("snapshot", "meter_id").distinct()
    relays = (
        relay_links(routes)
        .groupBy("snapshot", "repeater_id")
        .agg(F.count(F.lit(1)).alias("relays"))
        .withColumnRenamed("repeater_id", "meter_id")
    )
    missing = registered_meters(spark, root).join(own, ["snapshot", "meter_id"], "left_anti")
    return missing.join(relays, ["snapshot", "meter_id"], "left").select(
        "snapshot", "meter_id", F.coalesce("relays", F.lit(0)).cast("bigint").alias("relays")
    )


def impact_change_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's total impact per snapshot next to its total in the latest earlier
    snapshot where it has valid lines, with the change. The window spans one meter's
    snapshots only."""
    totals = snapshot_totals(spark, root).select("meter_id", "snapshot", "total_impact")
    w = Window.partitionBy("meter_id").orderBy("snapshot")
    prev_snap = F.lag("snapshot").over(w)
    prev_imp = F.lag("total_impact").over(w)
    return totals.select(
        "meter_id",
        "snapshot",
        "total_impact",
        prev_snap.alias("previous_snapshot"),
        prev_imp.alias("previous_impact"),
        (F.col("total_impact") - prev_imp).alias("delta"),
    )


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose set of distinct route texts differs from that of their previous snapshot
    (the latest earlier one where they have valid lines).

    Sets are compared exactly with a join on (meter, snapshot, route text), which spreads
    any meter's routes over many tasks; only changed pairs are gathered into arrays.
    """
    routes = snapshot_routes(spark, root)
    texts = routes.select("meter_id", "snapshot", F.col("line").alias("route")).distinct()
    snaps = texts.select("meter_id", "snapshot").distinct()
    w = Window.partitionBy("meter_id").orderBy("snapshot")
    pairs = snaps.select(
        "meter_id", "snapshot", F.lag("snapshot").over(w).alias("previous_snapshot")
    ).filter(F.col("previous_snapshot").isNotNull())
    # Previous routes relabelled to the snapshot that follows them.
    prev = texts.join(
        pairs.withColumnRenamed("snapshot", "_next").withColumnRenamed(
            "previous_snapshot", "snapshot"
        ),
        ["meter_id", "snapshot"],
    ).select("meter_id", F.col("_next").alias("snapshot"), "route", F.lit(1).alias("_in_prev"))
    cur = texts.join(pairs.select("meter_id", "snapshot"), ["meter_id", "snapshot"]).withColumn(
        "_in_cur", F.lit(1)
    )
    diff = (
        cur.join(prev, ["meter_id", "snapshot", "route"], "full")
        .filter(F.col("_in_prev").isNull() | F.col("_in_cur").isNull())
        .select("meter_id", "snapshot")
        .distinct()
    )
    changed = diff.join(pairs, ["meter_id", "snapshot"])
    cur_sets = (
        texts.join(changed.select("meter_id", "snapshot"), ["meter_id", "snapshot"])
        .groupBy("meter_id", "snapshot")
        .agg(F.sort_array(F.collect_list("route")).alias("routes"))
    )
    prev_sets = (
        texts.join(
            changed.select("meter_id", F.col("previous_snapshot").alias("snapshot")).distinct(),
            ["meter_id", "snapshot"],
        )
        .groupBy("meter_id", "snapshot")
        .agg(F.sort_array(F.collect_list("route")).alias("previous_routes"))
        .withColumnRenamed("snapshot", "previous_snapshot")
    )
    return (
        changed.join(cur_sets, ["meter_id", "snapshot"])
        .join(prev_sets, ["meter_id", "previous_snapshot"])
        .select("meter_id", "snapshot", "previous_snapshot", "previous_routes", "routes")
    )


def current_score_impact_join(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, each valid current reading paired with its meter's total impact in
    that snapshot, with their product. Readings of the hottest meters are salted so no
    task receives a whole meter."""
    readings = valid_feed(spark, root, "current")
    totals = snapshot_totals(spark, root).select("snapshot", "meter_id", "total_impact")
    joined = skew.salted_join(
        readings.select("snapshot", "source_file", "line_no", "meter_id", "score"),
        totals,
        ["snapshot", "meter_id"],
        ["source_file", "line_no"],
    )
    return joined.select(
        "snapshot",
        "source_file",
        "line_no",
        "meter_id",
        "score",
        "total_impact",
        (F.col("score").cast("bigint") * F.col("total_impact")).alias("product"),
    )


def legacy_score_impact_join(spark: SparkSession, root: str) -> DataFrame:
    """Each valid legacy reading paired with its meter's total impact from the flat route
    folder, with their product; readings without a route give no row."""
    readings = valid_feed(spark, root, "legacy")
    totals = M.meter_totals(valid_feed(spark, root, "routes", FLAT), []).select(
        "meter_id", "total_impact"
    )
    joined = skew.salted_join(
        readings.select("source_file", "line_no", "meter_id", "score"),
        totals,
        ["meter_id"],
        ["source_file", "line_no"],
    )
    return joined.select(
        "source_file",
        "line_no",
        "meter_id",
        "score",
        "total_impact",
        (F.col("score").cast("bigint") * F.col("total_impact")).alias("product"),
    )


def weak_repeater_search(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, concentrator and repeater: how many meters relay through it with which mean score,
    beside the other meters of the concentrator. A repeater whose dependents score far lower than
    the rest is worth a visit.

    The others are the concentrator's totals less the repeater's dependents, so no repeater meets
    meters that don't use it. Scores are added as exact decimals, which makes the difference exact."""
    place = ["snapshot", "concentrator"]
    lines = snapshot_routes(spark, root).filter(F.col("meter_id") != X.FACTORY_DEFAULT_ID).select(
        "snapshot", L.concentrator_of("source_file").alias("concentrator"), "meter_id", "nodes"
    )
    stats = M.reading_stats(valid_feed(spark, root, "current", SNAP))
    score = (F.col("sum_score") / F.col("n_readings")).cast("decimal(38,15)").alias("score")
    scored = lines.join(stats.select("snapshot", "meter_id", score), ["snapshot", "meter_id"])
    # a meter without relays has one NULL repeater, so that it still counts among all meters
    relays = F.explode_outer(F.array_distinct(F.array_remove(F.slice("nodes", F.lit(2), F.size("nodes")), F.col("meter_id"))))
    pairs = scored.select(*place, "meter_id", "score", relays.alias("repeater_id")).distinct()
    everyone = pairs.select(*place, "meter_id", "score").distinct().groupBy(*place).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    through = pairs.filter("repeater_id IS NOT NULL").groupBy(*place, "repeater_id").agg(
        F.count(F.lit(1)).alias("dependents"), F.sum("score").alias("s")
    )
    others = F.col("n") - F.col("dependents")
    return through.join(everyone, place).select(
        *place, "repeater_id", "dependents", M.exact_mean(F.col("s"), F.col("dependents")).alias("dependent_score"),
        others.alias("others"), M.exact_mean(F.col("total") - F.col("s"), others).alias("other_score"),
    )


def single_points_of_failure(spark: SparkSession, root: str) -> DataFrame:
    """Repeaters that no known path of some other meter avoids: how many meters each would cut off if it
    failed, beside those that have any route through it. Steps of different routes and snapshots
    combine into paths."""
    routes = snapshot_routes(spark, root).select("meter_id", "nodes").distinct()
    steps = F.explode(F.arrays_zip(F.slice("nodes", F.lit(1), F.size("nodes") - 1).alias("src"), F.slice("nodes", F.lit(2), F.size("nodes")).alias("dst")))
    # the rest of a line is a way to the concentrator for each id in it; the shortest one serves
    rest = F.posexplode("nodes").alias("at", "node_id")
    ways = routes.select("nodes", rest).select("node_id", F.expr("slice(nodes, at + 2, size(nodes))").alias("via"))
    shortest = ways.groupBy("node_id").agg(F.min(F.struct(F.size("via").alias("hops"), "via")).alias("w"))
    cuts = G.unavoidable_nodes(routes.select(steps.alias("s")).select("s.src", "s.dst"), shortest.select("node_id", "w.via"))
    meters = routes.select(F.col("meter_id").alias("node_id")).distinct()
    cut_off = cuts.join(meters, "node_id").groupBy(F.col("cut").alias("repeater_id")).agg(F.count(F.lit(1)).alias("cut_off_meters"))
    uses = routes.select("meter_id", F.explode(F.slice("nodes", F.lit(2), F.size("nodes"))).alias("repeater_id"))
    dependent = uses.filter("meter_id <> repeater_id").distinct().groupBy("repeater_id").agg(F.count(F.lit(1)).alias("dependent_meters"))
    return cut_off.join(dependent, "repeater_id")


# --- reference SQL ------------------------------------------------------------------------
# DuckDB statements over meterlens.plans.feeds.FEED_CTES_SQL, written with plain window
# functions; tests compare the queries above with them.

_TOTALS = (
    "t AS (SELECT snapshot, meter_id, CAST(sum(impact) AS BIGINT) AS ti, "
    "CAST(sum(vulnerability) AS BIGINT) AS tv, count(*) AS n FROM routes_v GROUP BY ALL) "
)
VULNERABILITY_BY_METER_SQL = with_feeds(
    _TOTALS + "SELECT snapshot, meter_id, tv, n, "
    "CAST(rank() OVER (PARTITION BY snapshot ORDER BY tv DESC) AS INTEGER) FROM t"
)
VULNERABILITY_IMPACT_BY_METER_SQL = with_feeds(
    _TOTALS + "SELECT snapshot, meter_id, tv, ti, CAST(tv AS DECIMAL(38,0)) * ti FROM t"
)
TOP_IMPACT_METERS_SQL = with_feeds(
    _TOTALS + ", r AS (SELECT snapshot, meter_id, ti, "
    "CAST(rank() OVER (PARTITION BY snapshot ORDER BY ti DESC) AS INTEGER) AS rk FROM t) "
    "SELECT * FROM r WHERE rk <= 10"
)
IMPACT_PERCENTILE_RANK_SQL = with_feeds(
    _TOTALS + "SELECT snapshot, meter_id, ti, "
    "percent_rank() OVER (PARTITION BY snapshot ORDER BY ti), "
    "cume_dist() OVER (PARTITION BY snapshot ORDER BY ti) FROM t"
)
IMPACT_PARETO_SHARE_SQL = with_feeds(
    _TOTALS + "SELECT snapshot, meter_id, ti, "
    "row_number() OVER (PARTITION BY snapshot ORDER BY ti DESC, meter_id), "
    "sum(ti) OVER (PARTITION BY snapshot ORDER BY ti DESC, meter_id "
    "              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "  / nullif(sum(ti) OVER (PARTITION BY snapshot), 0) FROM t"
)
MULTI_ROUTE_METERS_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, meter_id, count(*), count(DISTINCT line), min(impact), "
    "max(impact) FROM routes_v GROUP BY ALL HAVING count(*) >= 2"
)
ROUTE_LOOPS_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, source_file, line_no, meter_id, CAST(len(nodes) AS INTEGER), "
    "CAST(len(list_distinct(nodes)) AS INTEGER), list_contains(nodes[2:], meter_id) "
    "FROM routes_c WHERE reason IS NULL AND len(list_distinct(nodes)) < len(nodes)"
)
_LINKS = (
    "lk AS (SELECT DISTINCT snapshot, meter_id, source_file, line_no, "
    "unnest(nodes[2:]) AS rid FROM routes_v) "
)
REPEATER_DEPENDENTS_SQL = with_feeds(
    _LINKS + ", own AS (SELECT DISTINCT snapshot, meter_id FROM routes_v) "
    "SELECT l.snapshot, rid, count(DISTINCT l.meter_id), count(*), "
    "bool_or(o.meter_id IS NOT NULL) FROM lk l LEFT JOIN own o "
    "ON o.snapshot = l.snapshot AND o.meter_id = l.rid GROUP BY l.snapshot, rid"
)
ORPHAN_REPEATERS_SQL = with_feeds(
    _LINKS + ", reg AS (SELECT DISTINCT snapshot, meter_id FROM registry_v) "
    "SELECT snapshot, rid, count(*) FROM lk WHERE NOT EXISTS (SELECT 1 FROM reg "
    "WHERE reg.snapshot = lk.snapshot AND reg.meter_id = lk.rid) GROUP BY ALL"
)
METERS_WITHOUT_ROUTE_SQL = with_feeds(
    _LINKS + ", reg AS (SELECT DISTINCT snapshot, meter_id FROM registry_v) "
    "SELECT r.snapshot, r.meter_id, (SELECT count(*) FROM lk WHERE lk.snapshot = r.snapshot "
    "AND lk.rid = r.meter_id) FROM reg r WHERE NOT EXISTS (SELECT 1 FROM routes_v v "
    "WHERE v.snapshot = r.snapshot AND v.meter_id = r.meter_id)"
)
IMPACT_CHANGE_BETWEEN_SNAPSHOTS_SQL = with_feeds(
    _TOTALS + "SELECT meter_id, snapshot, ti, "
    "lag(snapshot) OVER (PARTITION BY meter_id ORDER BY snapshot), "
    "lag(ti) OVER (PARTITION BY meter_id ORDER BY snapshot), "
    "ti - lag(ti) OVER (PARTITION BY meter_id ORDER BY snapshot) FROM t"
)
ROUTE_CHANGES_SQL = with_feeds(
    "s AS (SELECT meter_id, snapshot, list_sort(list_distinct(list(line))) AS routes "
    "      FROM routes_v GROUP BY ALL), "
    "p AS (SELECT *, lag(snapshot) OVER (PARTITION BY meter_id ORDER BY snapshot) AS ps, "
    "      lag(routes) OVER (PARTITION BY meter_id ORDER BY snapshot) AS pr FROM s) "
    "SELECT meter_id, snapshot, ps, pr, routes FROM p WHERE ps IS NOT NULL AND pr <> routes"
)
CURRENT_SCORE_IMPACT_JOIN_SQL = with_feeds(
    _TOTALS + "SELECT c.snapshot, c.source_file, c.line_no, c.meter_id, c.score, t.ti, "
    "CAST(c.score AS BIGINT) * t.ti FROM current_v c JOIN t "
    "ON c.snapshot = t.snapshot AND c.meter_id = t.meter_id"
)
LEGACY_SCORE_IMPACT_JOIN_SQL = with_feeds(
    "t AS (SELECT meter_id, CAST(sum(impact) AS BIGINT) AS ti FROM routes_c "
    "      WHERE reason IS NULL AND snapshot IS NULL GROUP BY ALL) "
    "SELECT l.source_file, l.line_no, l.meter_id, l.score, t.ti, CAST(l.score AS BIGINT) * t.ti "
    "FROM legacy_v l JOIN t USING (meter_id)"
)


# --- relay-network graph ------------------------------------------------------------------


def _route_edges(routes: DataFrame) -> DataFrame:
    """Consecutive fields of each valid route line as (snapshot, src, dst), src nearer the
    meter and dst nearer the concentrator."""
    idx = F.sequence(F.lit(1), F.size("nodes") - 1)
    pairs = F.transform(idx, lambda i: F.struct(F.get("nodes", i - 1).alias("src"), F.get("nodes", i).alias("dst")))
    return routes.select("snapshot", F.explode(pairs).alias("e")).select(
        "snapshot", "e.src", "e.dst"
    )


def repeater_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: connected parts of the relay network formed by all valid routes (ids
    joined when adjacent on a line); each node with its component's smallest id and the
    component's size."""
    routes = snapshot_routes(spark, root)
    edges = _route_edges(routes)
    # A one-id line has no edge; such a node is its own component unless linked elsewhere.
    singles = routes.select("snapshot", F.col("meter_id").alias("src"), F.col("meter_id").alias("dst"))
    labels = G.connected_components(edges.unionByName(singles), ["snapshot"])
    sizes = labels.groupBy("snapshot", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["snapshot", "component"]).select(
        "snapshot", "node_id", "component", "component_size"
    )


def shortest_relay_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: each node's fewest relay hops to an exit (the last id of some valid
    line) over all routes combined; exits are at distance 0."""
    routes = snapshot_routes(spark, root)
    n = F.size("nodes")
    positions = routes.select("snapshot", F.posexplode("nodes").alias("pos", "node_id"), n.alias("_n"))
    bounds = positions.select(
        "snapshot", "node_id", (F.col("_n") - 1 - F.col("pos")).alias("distance")
    )
    return G.hops_to_exit(_route_edges(routes), bounds, ["snapshot"]).select(
        "snapshot", "node_id", "distance"
    )


# Devices that were never given an id of their own report one whose digits are all zero.
UNPROGRAMMED = "^[A-Za-z]*0+$"


def repeater_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: every id that relays for other meters, ranked by the traffic that its
    failure would cut off (1 = most): the valid current readings of meters whose routes all pass
    through it. Meters with a route around it stay connected and don't count. Ids shared by
    unprogrammed devices are left out, because their readings can't be told apart."""
    routes = snapshot_routes(spark, root).filter(~F.col("meter_id").rlike(UNPROGRAMMED))
    readings = valid_feed(spark, root, "current").filter(~F.col("meter_id").rlike(UNPROGRAMMED))
    meter = ["snapshot", "meter_id"]
    own = routes.groupBy(*meter).agg(F.count(F.lit(1)).alias("_routes"))
    sent = readings.groupBy(*meter).agg(F.count(F.lit(1)).alias("_readings"))
    via = relay_links(routes).filter("repeater_id <> meter_id").groupBy(*meter, "repeater_id").agg(
        F.count(F.lit(1)).alias("_via")
    )
    cut = F.col("_via") == F.col("_routes")
    scored = via.join(own, meter).join(sent, meter, "left").groupBy("snapshot", "repeater_id").agg(
        F.count(F.lit(1)).alias("dependent_meters"),
        F.count_if(cut).alias("cut_off_meters"),
        F.coalesce(F.sum(F.when(cut, F.col("_readings"))), F.lit(0)).alias("cut_off_readings"),
    )
    total = sent.groupBy("snapshot").agg(F.sum("_readings").alias("_all"))
    ranked = M.rank_by_value(scored, ["snapshot"], "cut_off_readings").join(total, "snapshot", "left")
    return ranked.select(
        "snapshot", "repeater_id", "dependent_meters", "cut_off_meters", "cut_off_readings",
        (F.col("cut_off_readings") / F.col("_all")).alias("traffic_share"),
        F.col("rank").cast("int").alias("rank"),
    )


def route_hop_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and hop count (ids after the meter): valid route lines, distinct meters
    and the share of the snapshot's lines, to follow the relay depth of the network."""
    routes = snapshot_routes(spark, root)
    hist = routes.groupBy("snapshot", F.col("impact").alias("hops")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("meter_id").alias("n_meters")
    )
    everything = Window.partitionBy("snapshot")
    return hist.select(
        "snapshot", "hops", "n_lines", "n_meters",
        (F.col("n_lines") / F.sum("n_lines").over(everything)).alias("line_share"),
    )


def route_depth_by_concentrator(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and concentrator: mean and maximum hops of its valid route lines, to compare
    how deep the concentrators' networks are."""
    routes = valid_feed(spark, root, "routes", ("snapshot",))
    return routes.groupBy("snapshot", L.concentrator_of("source_file").alias("concentrator")).agg(
        F.avg("impact").alias("mean_hops"), F.max("impact").cast("int").alias("max_hops")
    )


ROUTE_DEPTH_BY_CONCENTRATOR_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, split_part(source_file, '/', 5), avg(impact), max(impact) "
    "FROM routes_v GROUP BY ALL"
)


def repeater_load_change(spark: SparkSession, root: str) -> DataFrame:
    """Per repeater and snapshot where it relays: dependent meters now and in the latest
    earlier snapshot where it relayed, and the change, to spot relays whose load jumps.
    The window spans one repeater's snapshots."""
    deps = repeater_dependents(spark, root).select("snapshot", "repeater_id", "dependent_meters")
    w = Window.partitionBy("repeater_id").orderBy("snapshot")
    prev = F.lag("dependent_meters").over(w)
    return deps.select(
        "repeater_id",
        "snapshot",
        "dependent_meters",
        F.lag("snapshot").over(w).alias("previous_snapshot"),
        prev.alias("previous_dependent_meters"),
        (F.col("dependent_meters") - prev).alias("change"),
    )


ROUTE_HOP_HISTOGRAM_SQL = with_feeds(
    "x AS (SELECT 1) SELECT snapshot, impact, count(*), count(DISTINCT meter_id), "
    "count(*) / sum(count(*)) OVER (PARTITION BY snapshot) FROM routes_v GROUP BY snapshot, impact"
)
REPEATER_LOAD_CHANGE_SQL = with_feeds(
    _LINKS + ", d AS (SELECT snapshot, rid, count(DISTINCT meter_id) AS m FROM lk GROUP BY ALL) "
    "SELECT rid, snapshot, m, lag(snapshot) OVER w, lag(m) OVER w, m - lag(m) OVER w FROM d "
    "WINDOW w AS (PARTITION BY rid ORDER BY snapshot)"
)
WEAK_REPEATER_SEARCH_SQL = with_feeds(
    "m AS (SELECT snapshot, meter_id, avg(score) AS score FROM current_v GROUP BY ALL), "
    "r AS (SELECT snapshot, string_split(source_file, '/')[5] AS c, meter_id, f FROM routes_v "
    f"  WHERE meter_id <> '{X.FACTORY_DEFAULT_ID}'), "
    "a AS (SELECT DISTINCT snapshot, c, meter_id, score FROM r JOIN m USING (snapshot, meter_id)), "
    "d AS (SELECT DISTINCT snapshot, c, meter_id, unnest(f[2:]) AS rep FROM r), "
    "p AS (SELECT DISTINCT snapshot, c, rep FROM d JOIN a USING (snapshot, c, meter_id) WHERE rep <> meter_id) "
    "SELECT p.snapshot, p.c, p.rep, count(d.rep), avg(a.score) FILTER (WHERE d.rep IS NOT NULL), "
    "count(*) FILTER (WHERE d.rep IS NULL), avg(a.score) FILTER (WHERE d.rep IS NULL) "
    "FROM p JOIN a USING (snapshot, c) LEFT JOIN d ON d.snapshot = p.snapshot AND d.c = p.c AND d.rep = p.rep "
    "AND d.meter_id = a.meter_id AND d.rep <> a.meter_id GROUP BY ALL"
)
# A repeater is taken out in turn, and the ways of all meters are walked again without it.
SINGLE_POINTS_OF_FAILURE_SQL = with_feeds(
    "l AS (SELECT DISTINCT f FROM routes_v), "
    "e AS (SELECT DISTINCT unnest(f) AS a, unnest(list_append(f[2:], 'exit')) AS b FROM l), "
    "d AS (SELECT DISTINCT f[1] AS m, unnest(f[2:]) AS r FROM l), "
    "c AS (SELECT r, count(*) AS n FROM d WHERE m <> r GROUP BY r), "
    "reach AS (SELECT r, 'exit' AS x FROM c UNION SELECT r, a FROM reach JOIN e ON b = x WHERE a <> r) "
    "SELECT r, count(*), any_value(n) FROM c, (SELECT DISTINCT f[1] AS m FROM l) WHERE m <> r AND NOT EXISTS "
    "(SELECT 1 FROM reach WHERE reach.r = c.r AND reach.x = m) GROUP BY r"
).replace("WITH ", "WITH RECURSIVE ", 1)
