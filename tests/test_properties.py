"""Laws that hold between queries on the real feeds."""

from pyspark.sql import functions as F

from meterlens.plans import crossfeed, feeds, network, readings, reports
from meterlens.operators import parse


def test_valid_plus_rejected_is_every_line(spark, small):
    rec = feeds.feed_line_reconciliation(spark, small)
    bad = rec.filter(F.col("valid") + F.col("bad_shape") + F.col("bad_number") != F.col("lines"))
    assert bad.count() == 0
    totals = rec.groupBy("feed").agg(F.sum("valid").alias("v"), F.sum("lines").alias("n"))
    for r in totals.collect():
        table_valid = parse.valid(feeds.parsed(spark, small, r.feed)).count()
        assert table_valid == r.v


def test_histograms_sum_to_valid_lines(spark, small):
    rep = reports.phase_report(spark, small)
    detail = rep.filter("section = 'detail'").groupBy("snapshot").agg(F.sum("total").alias("t"))
    rejects = rep.filter("section = 'rejects'").groupBy("snapshot").agg(F.count("*").alias("r"))
    lines = feeds.parsed(spark, small, "registry").groupBy("snapshot").agg(F.count("*").alias("n"))
    joined = lines.join(detail, "snapshot", "left").join(rejects, "snapshot", "left")
    assert joined.filter(F.coalesce("t", F.lit(0)) + F.coalesce("r", F.lit(0)) != F.col("n")).count() == 0


def test_mean_vulnerability_is_mean_impact_plus_one(spark, small):
    imp = {r.snapshot: r.mean for r in reports.impact_report(spark, small).filter("section='summary'").collect()}
    vul = {r.snapshot: r.mean for r in reports.vulnerability_report(spark, small).filter("section='summary'").collect()}
    assert imp.keys() == vul.keys()
    for k in imp:
        assert abs(vul[k] - imp[k] - 1) < 1e-9


def test_vulnerability_minus_impact_is_line_count(spark, small):
    v = network.vulnerability_by_meter(spark, small)
    i = network.vulnerability_impact_by_meter(spark, small).select("snapshot", "meter_id", "total_impact")
    j = v.join(i, ["snapshot", "meter_id"])
    assert j.filter(F.col("total_vulnerability") - F.col("total_impact") != F.col("n_lines")).count() == 0


def test_phase_means_weight_to_report_mean(spark, small):
    by_phase = crossfeed.score_impact_mean_by_phase(spark, small)
    weighted = by_phase.groupBy("snapshot").agg(
        (F.sum(F.col("mean_product") * F.col("n_products")) / F.sum("n_products")).alias("m")
    )
    report = reports.current_score_impact_report(spark, small).filter("section = 'summary'")
    for r in weighted.join(report.select("snapshot", "mean"), "snapshot").collect():
        assert abs(r.m - r.mean) <= 1e-9 * max(1.0, abs(r.mean))


def test_rollup_levels_each_sum_to_grand_total(spark, small):
    rolled = crossfeed.reading_band_rollup(spark, small)
    sums = {r.level: r.s for r in rolled.groupBy("level").agg(F.sum("n_readings").alias("s")).collect()}
    assert len(set(sums.values())) == 1 and set(sums) == {0, 1, 2, 3}


def test_pareto_share_is_monotone_and_ends_at_one(spark, small):
    rows = network.impact_pareto_share(spark, small).orderBy("snapshot", "position").collect()
    last = {}
    for r in rows:
        if r.cumulative_share is None:
            continue
        assert r.cumulative_share >= last.get(r.snapshot, 0) - 1e-12
        last[r.snapshot] = r.cumulative_share
    assert all(abs(v - 1.0) < 1e-9 for v in last.values())


def test_results_do_not_depend_on_partitioning(spark, small):
    a = reports.daily_report_batch(spark, small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.daily_report_batch(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_unified_readings_counts_equal_parses(spark, small):
    u = readings.unified_readings(spark, small)
    counts = {r.format: r["count"] for r in u.groupBy("format").count().collect()}
    assert counts["legacy"] == feeds.legacy_reading_parse(spark, small).count()
    assert counts["current"] == feeds.current_reading_parse(spark, small).count()
