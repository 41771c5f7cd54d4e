"""Skew handling: salted joins equal plain joins, and the broadcast hot-key list is bounded."""

from pyspark.sql import functions as F

from meterlens.operators import skew
from meterlens.session import checkpoint_root


def test_salted_join_equals_plain_join(spark):
    # Made-up readings: one meter holds most rows, a few others hold one each, and one
    # reading has no matching meter.
    big = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit("HOT0000000000"))
        .otherwise(F.format_string("M%012d", F.col("id") % 37))
        .alias("meter_id"),
        F.col("id").alias("line_no"),
    ).union(spark.createDataFrame([("NOROUTE", 99999)], "meter_id STRING, line_no BIGINT"))
    small = spark.createDataFrame(
        [("HOT0000000000", 7)] + [(f"M{i:012d}", i) for i in range(37)],
        "meter_id STRING, total INT",
    )
    plain = sorted(big.join(small, "meter_id").collect())
    salted = sorted(
        skew.salted_join(big, small, ["meter_id"], ["line_no"], buckets=8, hot_share=0.02).collect()
    )
    assert salted == plain
    left = skew.salted_join(big, small, ["meter_id"], ["line_no"], how="left", buckets=8, hot_share=0.02)
    assert left.count() == big.count()


def test_hot_keys_are_few_and_the_same_each_time(spark):
    ties = spark.range(10000).select((F.col("id") % 1000).alias("k"))
    assert skew.hot_keys(ties, ["k"], share=0.001).count() == 0  # all keys hold the same share
    hot = ties.union(spark.range(5000).select((F.col("id") % 10).alias("k")))
    for _ in range(2):
        assert {r.k for r in skew.hot_keys(hot, ["k"], share=0.01).collect()} == set(range(10))


def test_salted_join_with_tied_keys_keeps_every_row_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        big = spark.range(6000).select((F.col("id") % 300).alias("k"), "id")
        small = spark.range(300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
        joined = skew.salted_join(big, small, ["k"], ["id"], hot_share=0.003)
        assert sorted(joined.collect()) == sorted(big.join(small, "k").collect())
        assert joined.filter("k = 7").count() == 20
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_checkpoint_root_uses_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = configured or spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == expected.rstrip("/")
