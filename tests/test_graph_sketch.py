"""Graph operators against brute force on made-up networks, and sketches against exact
answers on the real feeds."""

import collections
import math

from pyspark.sql import functions as F

from meterlens.operators import graph
from meterlens.plans import network, readings
from meterlens.session import cut_lineage
from tests.landing import lines_of, write_tables


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, a, b in edges:
        for n in (a, b):
            parent.setdefault((p, n), (p, n))
        ra, rb = find((p, a)), find((p, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {k: find(k)[1] for k in parent}


def test_components_on_made_up_graph(spark):
    # Made-up relay networks: a long chain, a loop, a self-edge and two parts per snapshot.
    chain = [("s1", f"N{i:03d}", f"N{i + 1:03d}") for i in range(60)]
    edges = chain + [
        ("s1", "A", "B"), ("s1", "B", "C"), ("s1", "C", "A"), ("s1", "Z", "Z"),
        ("s2", "N001", "Q"), ("s2", "Q", "R"),
    ]
    df = spark.createDataFrame(edges, "snapshot STRING, src STRING, dst STRING")
    got = {(r.snapshot, r.node_id): r.component for r in graph.connected_components(df, ["snapshot"]).collect()}
    assert got == _brute_components(edges)


def test_hops_to_exit_on_made_up_routes(spark):
    # Made-up routes: X reaches an exit faster by switching lines.
    lines = [("s", ["X", "P1", "P2", "P3", "E1"]), ("s", ["P1", "E2"]), ("s", ["E1"])]
    edges = [(s, a, b) for s, ns in lines for a, b in zip(ns, ns[1:])]
    bounds = [(s, n, len(ns) - 1 - i) for s, ns in lines for i, n in enumerate(ns)]
    e = spark.createDataFrame(edges, "snapshot STRING, src STRING, dst STRING")
    b = spark.createDataFrame(bounds, "snapshot STRING, node_id STRING, distance INT")
    got = {r.node_id: r.distance for r in graph.hops_to_exit(e, b, ["snapshot"]).collect()}
    assert got == {"X": 2, "P1": 1, "P2": 2, "P3": 1, "E1": 0, "E2": 0}


def test_rounds_write_only_what_changed(spark, monkeypatch):
    """A made-up chain whose lengths are found one node a round, among 60 nodes next to the exit."""
    edges = [("s", f"C{i}", f"C{i - 1}" if i else "E") for i in range(6)] + [("s", f"N{i}", "E") for i in range(60)]
    bounds = [("s", "E", 0)] + [("s", a, 1 if b == "E" else 99) for _, a, b in edges]
    written = []

    def kept(df, *name):
        out = cut_lineage(df, *name)
        written.append(out.count())
        return out

    monkeypatch.setattr(graph, "_cut", kept)
    e = spark.createDataFrame(edges, "snapshot STRING, src STRING, dst STRING")
    b = spark.createDataFrame(bounds, "snapshot STRING, node_id STRING, distance INT")
    got = {r.node_id: r.distance for r in graph.hops_to_exit(e, b, ["snapshot"]).collect()}
    assert got == {"E": 0} | {f"C{i}": i + 1 for i in range(6)} | {f"N{i}": 1 for i in range(60)}
    assert len(written) > 6 and sum(written) < 4 * len(got)


def test_relay_queries_match_brute_force(spark, small):
    lines = [(r.snapshot, list(r.nodes)) for r in network.snapshot_routes(spark, small).select("snapshot", "nodes").collect()]
    edges = [(s, n, n) for s, ns in lines for n in ns] + [(s, a, b) for s, ns in lines for a, b in zip(ns, ns[1:])]
    comp = _brute_components(edges)
    size = collections.Counter((k[0], v) for k, v in comp.items())
    got = {(r.snapshot, r.node_id): (r.component, r.component_size)
           for r in network.repeater_network_components(spark, small).collect()}
    assert got == {k: (v, size[(k[0], v)]) for k, v in comp.items()}
    back = collections.defaultdict(set)
    dist = {}
    for s, ns in lines:
        dist[(s, ns[-1])] = 0
        for a, b in zip(ns, ns[1:]):
            back[(s, b)].add((s, a))
    frontier = [k for k in dist]
    while frontier:
        nxt = []
        for v in frontier:
            for u in back[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    got = {(r.snapshot, r.node_id): r.distance for r in network.shortest_relay_distance(spark, small).collect()}
    assert got == dist


def test_heavy_hitters_meet_their_bounds(spark, small):
    got = {(r.snapshot, r.meter_id): r.est_readings for r in readings.approx_chatty_meters(spark, small).collect()}
    counts = readings._readings(spark, small).groupBy("snapshot", "meter_id").count()
    n = {r.snapshot: r.n for r in counts.groupBy("snapshot").agg(F.sum("count").alias("n")).collect()}
    exact = {(r.snapshot, r.meter_id): r["count"] for r in counts.collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n[k[0]]} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.005 * n[k[0]] and abs(est - exact[k]) <= 0.005 * n[k[0]]


def test_approximate_distinct_and_quantiles(spark, small):
    approx = {(r.snapshot, r.feed): r.approx_meters for r in readings.approx_distinct_meters(spark, small).collect()}
    from meterlens.plans.feeds import valid_feed

    for feed in ("registry", "routes", "current"):
        exact = valid_feed(spark, small, feed, ("snapshot",)).groupBy("snapshot").agg(
            F.countDistinct("meter_id").alias("n")
        )
        for r in exact.collect():
            est = approx[(r.snapshot, feed)]
            assert abs(est - r.n) <= max(0.05 * r.n, 10 if r.n < 1000 else 0)
    scores = readings._readings(spark, small).select("snapshot", "score").collect()
    by_snap = collections.defaultdict(list)
    for r in scores:
        by_snap[r.snapshot].append(r.score)
    for r in readings.approx_score_quantiles(spark, small).collect():
        vals = by_snap[r.snapshot]
        n = len(vals)
        assert r.n_readings == n
        for q, p in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert p in vals
            assert sum(v <= p for v in vals) >= (q - 0.01) * n
            assert sum(v >= p for v in vals) >= (1 - q - 0.01) * n


def test_stratified_sample_sizes_and_repeatability(spark, small):
    sample = readings.stratified_reading_sample(spark, small)
    rows = sample.collect()
    assert len({(r.source_file, r.line_no) for r in rows}) == len(rows)
    strata = readings._readings(spark, small).groupBy("snapshot", "band").count().collect()
    kept = collections.Counter((r.snapshot, r.band) for r in rows)
    for s in strata:
        n = s["count"]
        k = kept[(s.snapshot, s.band)]
        assert k >= 1
        assert 0.01 * n - 3 * math.sqrt(0.01 * n) - 1 <= k <= 0.01 * n + 3 * math.sqrt(0.01 * n) + 1
    again = readings.stratified_reading_sample(spark, small).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_repeater_centrality_matches_brute_force(spark, small):
    shared = "0" * 10
    routes = [
        (r.snapshot, list(r.nodes))
        for r in network.snapshot_routes(spark, small).select("snapshot", "nodes").collect()
        if not r.nodes[0].endswith(shared)
    ]
    per_meter = collections.Counter(
        (r.snapshot, r.meter_id) for r in readings._readings(spark, small).select("snapshot", "meter_id").collect()
    )
    common, meters = {}, collections.defaultdict(set)
    for s, (m, *relays) in routes:
        common[(s, m)] = common.get((s, m), set(relays)) & set(relays)
        for r in set(relays) - {m}:
            meters[(s, r)].add(m)
    cut = {(s, r): {m for m in ms if r in common[(s, m)]} for (s, r), ms in meters.items()}
    traffic = {(s, r): sum(per_meter[(s, m)] for m in ms) for (s, r), ms in cut.items()}
    got = {(r.snapshot, r.repeater_id): r for r in network.repeater_centrality(spark, small).collect()}
    assert set(got) == set(meters)
    for k, r in got.items():
        assert (r.dependent_meters, r.cut_off_meters, r.cut_off_readings) == (len(meters[k]), len(cut[k]), traffic[k])
        assert r.rank == 1 + sum(1 for k2, t in traffic.items() if k2[0] == k[0] and t > traffic[k])


def test_backup_routes_and_unprogrammed_devices_do_not_raise_centrality(spark, tmp_path):
    """Made-up network: A and B hang on R1 alone, C can go through R1 or R2, and R3 serves only an
    unprogrammed device, whose shared id sends most readings."""
    a, b, c, r1, r2, r3 = (f"MTR{i:010d}" for i in range(1, 7))
    shared = "MTR" + "0" * 10
    folder = "20250101/z/s/f/c"
    routes = [f"{a};{r1}", f"{b};{a};{r1}", f"{c};{r1}", f"{c};{r2}", f"{shared};{r3}"]
    sent = [a] * 2 + [b] + [c] * 5 + [shared] * 50
    root = write_tables(spark, str(tmp_path), {
        "route_lines": lines_of(f"{folder}/ROU00001.CFG", routes),
        "reading_lines": lines_of(f"{folder}/COM00001.NEW", [f"{m};202501010000;1;090" for m in sent]),
    })
    got = {r.repeater_id: (r.rank, r.cut_off_meters, r.cut_off_readings) for r in network.repeater_centrality(spark, root).collect()}
    assert got == {r1: (1, 2, 3), a: (2, 1, 1), r2: (3, 0, 0)}


def test_a_cut_keeps_nothing_that_the_optimizer_knew(spark):
    """Facts kept from round to round multiply until they fill the driver."""
    cut = cut_lineage(spark.range(5).filter("id > 1").selectExpr("id", "id AS copy"))
    assert cut._jdf.queryExecution().analyzed().constraints().isEmpty()
    assert sorted(cut.collect()) == [(2, 2), (3, 3), (4, 4)]
