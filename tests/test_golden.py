"""Hand-computed cases run end to end through the query functions.

All lines below are made up for the tests; ids, phases and statuses are invented.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from meterlens.plans import crossfeed, feeds, network, readings, registry, reports
from tests.landing import lines_of, write_tables

SNAP = "20251103/ZN0/SS0/FD0/DC0/"

REGISTRY = [
    "MTR0000000001;a;b;R;e",
    "MTR0000000002;a;b;S;e;f;g",
    "MTR0000000003;a;b;R;e",
    "MTR0000000003;a;b;R;e",
    "X;a;b;T;e",
    ";;;;",
    "MTR0000000004;a;b;r;",
    "MTR0000000005;a;b;R;e;f",
    "MTR0000000006;a;b;R",
    "",
]
ROUTES = [
    "MTR0000000001",
    "MTR0000000002;MTR0000000001",
    "MTR0000000003;MTR0000000002;MTR0000000001",
    "MTR0000000003;MTR0000000001",
    "MTR0000000003;MTR0000000001",
    "MTR0000000004;MTR0000000003;MTR0000000002;MTR0000000001",
    "MTR0000000005;",
    "MTR000000006;MTR0000000001",
    "MTR0000000007; MTR0000000001",
    "",
]
LEGACY = [
    "MTR0000000001 x (100.00%)",
    "MTR0000000002 x (95.70%)",
    "MTR0000000003 x (85.99%)",
    "MTR0000000003 x (86.00%)",
    "MTR0000000004 x (40.50%)",
    "MTR0000000009 x (95.10%)",
    "SHORT(99.00%)",
    "MTR0000000002 x (5.00%)",
    "MTR0000000002 (x) (95.00%)",
    "header line",
]
CURRENT = [
    "MTR0000000001;a;b;100",
    "MTR0000000002;a;b;095",
    "MTR0000000003;a;b;085",
    "MTR0000000003;a;b; 86",
    "MTR0000000004;;;040",
    "MTR0000000009;a;b;999",
    "MTR0000000002;a;b;-05",
    "MTR0000000002;a;b;95",
    "SHORT;a;b;095",
    "MTR0000000002;a;095",
    "MTR0000000002;a;b;095;",
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    route_rows = lines_of(SNAP + "ROU00000.CFG", ROUTES) + lines_of("ROU/DC0.CFG", ROUTES)
    # A reloaded file: every row of the registry file appears twice.
    reg_rows = lines_of(SNAP + "ADD00000.CFG", REGISTRY) * 2
    return write_tables(
        spark,
        base,
        {
            "registry_lines": reg_rows,
            "route_lines": route_rows,
            "reading_lines": lines_of(SNAP + "COM00000.NEW", CURRENT),
            "legacy_lines": lines_of("COM/C0_20251103.TXT", LEGACY),
        },
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_phase_counts_and_rejects(spark, root):
    rep = reports.phase_report(spark, root)
    detail = {r.item: r.total for r in rep.filter("section = 'detail'").collect()}
    assert detail == {"R": 3, "S": 1, "T": 1, "r": 1, "": 1}
    rejects = rep.filter("section = 'rejects'").select("line_no").collect()
    assert sorted(r.line_no for r in rejects) == [8, 9, 10]


def test_impact_and_vulnerability(spark, root):
    rep = reports.impact_report(spark, root)
    summary = rep.filter("section = 'summary'").first()
    assert summary.mean == pytest.approx(8 / 6)
    detail = {r.item: r.total for r in rep.filter("section = 'detail'").collect()}
    assert detail == {
        "MTR0000000003": 4, "MTR0000000004": 3, "MTR0000000002": 1, "MTR0000000001": 0,
    }
    assert rep.filter("section = 'rejects'").count() == 4
    vul = reports.vulnerability_report(spark, root)
    assert vul.filter("section = 'summary'").first().mean == pytest.approx(14 / 6)
    levels = {r.item: r.total for r in vul.filter("section = 'detail'").collect()}
    assert levels == {"4": 1, "3": 1, "2": 3, "1": 1}
    by_meter = rows(network.vulnerability_by_meter(spark, root), "meter_id", "total_vulnerability", "rank")
    assert by_meter == [
        ("MTR0000000001", 1, 4), ("MTR0000000002", 2, 3), ("MTR0000000003", 7, 1), ("MTR0000000004", 4, 2),
    ]


def test_vulnerability_impact_mean(spark, root):
    rep = reports.vulnerability_impact_report(spark, root)
    assert rep.filter("section = 'summary'").first().mean == pytest.approx(10.5)
    products = rows(network.vulnerability_impact_by_meter(spark, root), "meter_id", "product")
    assert [int(p) for _, p in products] == [0, 2, 28, 12]


def test_band_histograms(spark, root):
    legacy = reports.legacy_band_report(spark, root)
    assert {r.item: r.total for r in legacy.filter("section = 'detail'").collect()} == {
        "100": 1, "99": 1, "95": 2, "86": 1, "85": 2,
    }
    assert legacy.filter("section = 'rejects'").count() == 3
    current = reports.current_band_report(spark, root)
    assert {r.item: r.total for r in current.filter("section = 'detail'").collect()} == {
        "999": 1, "100": 1, "95": 1, "86": 1, "85": 3,
    }
    assert current.filter("section = 'rejects'").count() == 4


def test_score_impact_means(spark, root):
    legacy = reports.legacy_score_impact_report(spark, root)
    assert legacy.filter("section = 'summary'").first().mean == pytest.approx(179.8)
    items = [r.item for r in legacy.filter("section = 'rejects'").collect()]
    assert sorted(items) == ["legacy"] * 3 + ["routes"] * 4
    current = reports.current_score_impact_report(spark, root)
    assert current.filter("section = 'summary'").first().mean == pytest.approx(149.0)
    joined = rows(network.current_score_impact_join(spark, root), "meter_id", "score", "product")
    assert sorted(p for _, _, p in joined) == [-5, 0, 95, 120, 340, 344]


def test_reload_copies_count_once(spark, root):
    rec = feeds.feed_line_reconciliation(spark, root).filter("feed = 'registry'").first()
    assert (rec.lines, rec.repeated_rows, rec.valid, rec.bad_shape) == (10, 10, 7, 3)


def test_registry_conflicts_and_phases(spark, root):
    conflicts = registry.registry_conflicts(spark, root).collect()
    assert [(r.meter_id, r.n_records, r.phases, r.conflict) for r in conflicts] == [
        ("MTR0000000003", 2, ["R"], False)
    ]
    by_phase = rows(registry.distinct_meters_by_phase(spark, root), "phase", "n_meters", "n_records")
    assert by_phase == [("", 1, 1), ("R", 2, 3), ("S", 1, 1), ("T", 1, 1), ("r", 1, 1)]


def test_empty_join_gives_null_mean(spark, tmp_path):
    root = write_tables(
        spark,
        str(tmp_path),
        {
            "route_lines": lines_of(SNAP + "ROU00000.CFG", ["MTR0000000001"]),
            "reading_lines": lines_of(SNAP + "COM00000.NEW", ["MTR0000000009;a;b;090"]),
        },
    )
    rep = reports.current_score_impact_report(spark, root)
    summary = rep.filter("section = 'summary'").collect()
    assert len(summary) == 1 and summary[0].mean is None


def test_written_report_order_and_no_overwrite(spark, root, tmp_path):
    out = str(tmp_path)
    path = reports.run_report(spark, root, "impact_report", out, run_id="20260101-000000")
    assert os.path.basename(path) == "impact_report_20260101-000000"
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = [json.loads(x) for p in parts for x in open(os.path.join(path, p))]
    sections = [r["section"] for r in lines]
    assert sections == sorted(sections, key=["summary", "detail", "rejects"].index)
    detail = [(r["total"], r["item"]) for r in lines if r["section"] == "detail"]
    assert detail == sorted(detail, key=lambda t: (-t[0], t[1]))
    rejects = [(r["source_file"], r["line_no"]) for r in lines if r["section"] == "rejects"]
    assert rejects == sorted(rejects)
    assert "mean" in lines[-1] and lines[-1]["mean"] is None
    with pytest.raises(FileExistsError):
        reports.run_report(spark, root, "impact_report", out, run_id="20260101-000000")
    assert not [p for p in os.listdir(out) if p.startswith("_staging")]


def test_daily_batch_writes_each_job(spark, root, tmp_path):
    written = reports.run_daily_reports(spark, root, str(tmp_path), run_id="20260101-000000")
    assert sorted(os.path.basename(p) for p in written.values()) == sorted(
        f"{job}_20260101-000000" for job in reports.REPORTS
    )
    batch = reports.daily_report_batch(spark, root)
    assert batch.select("job").distinct().count() == 8
    assert batch.filter("job = 'legacy_band_report'").filter(F.col("snapshot").isNotNull()).count() == 0


def test_failed_report_leaves_no_folder(spark, root, tmp_path):
    bad = reports.report_rows(spark, root, "impact_report").withColumn(
        "total", F.expr("CASE WHEN section = 'detail' THEN assert_true(false) END").cast("bigint")
    )
    from meterlens.sources import sinks

    with pytest.raises(Exception):
        sinks.write_timestamped_run(bad, str(tmp_path), "impact_report", "20260101-000001")
    assert os.listdir(str(tmp_path)) == []


def test_readings_queries(spark, root):
    chatty = rows(readings.chatty_meters(spark, root), "meter_id", "n_readings", "rank")
    assert chatty[0] == ("MTR0000000001", 1, 3)
    assert ("MTR0000000002", 2, 1) in chatty and ("MTR0000000003", 2, 1) in chatty
    ranked = readings.readings_ranked_by_score(spark, root).collect()
    assert [r.score_rank for r in ranked] == [1, 2, 3, 4, 5, 6, 7]
    q = crossfeed.score_quantiles_by_phase(spark, root).collect()
    assert sum(r.n_readings for r in q) == 7


def test_typed_tables_are_written_partitioned(spark, root, tmp_path):
    paths = feeds.write_typed_tables(spark, root, str(tmp_path / "typed"))
    folders = sorted(p for p in os.listdir(paths["routes"]) if p.startswith("snapshot="))
    # Flat-folder routes have no snapshot and land in the default partition.
    assert folders == ["snapshot=20251103", "snapshot=__HIVE_DEFAULT_PARTITION__"]
    back = spark.read.parquet(paths["current"])
    assert back.count() == 7
    quarantine = spark.read.parquet(paths["quarantine"])
    assert {r.feed for r in quarantine.select("feed").distinct().collect()} == {
        "registry", "routes", "current", "legacy",
    }


def test_cleaned_and_unified_tables_are_written(spark, root, tmp_path):
    feeds.write_cleaned_tables(spark, root, str(tmp_path / "clean"))
    cleaned = spark.read.parquet(str(tmp_path / "clean" / "registry_lines.parquet"))
    assert cleaned.schema.names == ["source_file", "line_no", "line", "file_time"]
    assert cleaned.count() == len(REGISTRY)
    readings.write_unified_readings(spark, root, str(tmp_path / "unified"))
    back = spark.read.parquet(str(tmp_path / "unified"))
    assert {r.format: r["count"] for r in back.groupBy("format").count().collect()} == {
        "legacy": 7, "current": 7,
    }
