"""Physical plans: built-ins only on the hot path, pruned scans, no forced single partition."""

import re

import pytest

from meterlens.plans import crossfeed, feeds, incremental, network, readings, reports
from meterlens.sources import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", sorted(reports.REPORTS))
def test_reports_run_without_python(spark, small, job):
    plan = plan_of(getattr(reports, job)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "Coalesce 1" not in plan and "coalesce 1" not in plan.lower().replace("coalescepartitions", "")


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(reports.phase_report(spark, small))
    assert "file_time" not in plan
    assert "ReadSchema: struct<source_file:string,line_no:int,line:string>" in plan


def test_layout_filter_runs_in_the_scan_stage(spark, small):
    plan = plan_of(reports.impact_report(spark, small))
    assert "DataFilters: [coalesce(RLIKE(source_file" in plan


def test_vulnerability_impact_product_needs_no_join(spark, small):
    assert "Join" not in plan_of(network.vulnerability_impact_by_meter(spark, small))


FEEDS_READ = {
    "phase_report": 1, "impact_report": 1, "vulnerability_report": 1, "legacy_band_report": 1,
    "current_band_report": 1, "legacy_score_impact_report": 2, "current_score_impact_report": 2,
    "vulnerability_impact_report": 1,
}


@pytest.mark.parametrize("job", sorted(FEEDS_READ))
def test_each_feed_is_scanned_once_per_report(spark, small, job):
    df = getattr(reports, job)(spark, small)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == FEEDS_READ[job]


def test_daily_batch_scans_each_feed_layout_once(spark, small):
    df = reports.daily_report_batch(spark, small)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    # registry, routes (snapshot), routes (flat), current and legacy
    assert final.count("FileScan") == 5


GROWING = {
    "current_band_report": reports.current_band_report,
    "current_reading_parse": feeds.current_reading_parse,
    "approx_chatty_meters": readings.approx_chatty_meters,
    "approx_score_quantiles": readings.approx_score_quantiles,
    "chatty_meters": readings.chatty_meters,
    "unified_readings": readings.unified_readings,
    "snapshot_completeness": crossfeed.snapshot_completeness,
    "readings_ranked_by_score": readings.readings_ranked_by_score,
}


@pytest.mark.parametrize("job", sorted(GROWING))
def test_larger_tables_are_dealt_into_more_parts(spark, small, monkeypatch, job):
    """A part then stays as small as before. Nothing else about the lines changes."""
    usual = GROWING[job](spark, small).collect()
    monkeypatch.setattr(landing, "PART_BYTES", 500)
    parts = landing.parts_of(spark, small, "reading_lines")
    df = GROWING[job](spark, small)
    assert parts > 20 and sorted(map(str, df.collect())) == sorted(map(str, usual))
    dealt = re.findall(r"hashpartitioning\(source_file#\d+, line_no#\d+, (\d+)\)", plan_of(df))
    assert str(parts) in dealt and "8" not in dealt
    if job == "readings_ranked_by_score":  # its last step sorts all readings
        assert re.findall(r"rangepartitioning\(.*, (\d+)\)", plan_of(df).split("== Initial Plan ==")[0]) == [str(parts)]


def tasks_that_wrote(spark, *folders: str) -> int:
    files = spark.read.parquet(*folders).select("_metadata.file_name").distinct().collect()
    return len({r.file_name.split("-")[1] for r in files})


def test_a_large_load_is_dealt_into_more_parts(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "PART_BYTES", 500)
    incremental.incremental_snapshot_load(spark, small, str(tmp_path))
    assert tasks_that_wrote(spark, f"{tmp_path}/readings") > 20


@pytest.mark.parametrize("job", [
    "current_band_report",
    "approx_chatty_meters",
    "approx_score_quantiles",
    "chatty_meters",
    "unified_readings",
])
def test_lines_are_dealt_as_they_are_read(spark, small, job):
    """If the scan sorted its lines first, a task would hold all that it reads of a file."""
    dealt = re.findall(r"hashpartitioning\(source_file#\d+, line_no#\d+, \d+\), (\w+)", plan_of(GROWING[job](spark, small)))
    assert set(dealt) == {"REPARTITION_BY_COL"}
