"""Column rules for splitting and validating single lines."""

import pytest
from pyspark.sql import functions as F

from meterlens.functions import fields as X


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "line STRING").select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a;b;", ["a", "b", ""]),
        ("", [""]),
        (";;;;", ["", "", "", "", ""]),
    ],
)
def test_split_keeps_empty_fields(spark, line, expected):
    assert one(spark, X.split_fields("line", ";"), line) == expected


def test_split_on_parenthesis(spark):
    assert one(spark, X.split_fields("line", "("), "MTR0000000002 (x) (95.00%)") == [
        "MTR0000000002 ",
        "x) ",
        "95.00%)",
    ]


@pytest.mark.parametrize(
    "line,reason",
    [
        ("MTR0000000001", None),
        ("MTR0000000002;MTR0000000001", None),
        ("MTR0000000005;", "bad_shape"),
        ("MTR000000006;MTR0000000001", "bad_shape"),
        ("MTR0000000007; MTR0000000001", "bad_shape"),
        ("", "bad_shape"),
        (None, "bad_shape"),
        ("MTR0000000001\r", "bad_shape"),
    ],
)
def test_route_reason(spark, line, reason):
    assert one(spark, X.route_reason("line"), line) == reason


@pytest.mark.parametrize(
    "line,reason,score",
    [
        ("MTR0000000001;202511051608;PLC;100", None, 100),
        ("MTR0000000002;a;b;095", None, 95),
        ("MTR0000000003;a;b; 86", None, 86),
        ("MTR0000000002;a;b;-05", None, -5),
        ("MTR0000000009;a;b;999", None, 999),
        ("MTR0000000002;a;b;95", "bad_shape", 95),
        ("MTR0000000001;a;b;abc", "bad_number", None),
        ("MTR0000000001;a;b;9.5", "bad_number", None),
        ("MTR0000000001;a;b;N/A", "bad_number", None),
        ("SHORT;a;b;095", "bad_shape", 95),
        ("MTR0000000002;a;095", "bad_shape", None),
        ("MTR0000000002;a;b;095;", "bad_shape", 95),
        (None, "bad_shape", None),
    ],
)
def test_current_reason_and_score(spark, line, reason, score):
    assert one(spark, X.current_reason("line"), line) == reason
    if reason is None:
        assert one(spark, X.current_score("line"), line) == score


@pytest.mark.parametrize(
    "line,reason,value,score,band",
    [
        ("MTR0000000002 x (95.70%)", None, 95.7, 95, 95),
        ("MTR0000000004 x (40.50%)", None, 40.5, 40, 85),
        ("MTR0000000001 x (100.00%)", None, 100.0, 100, 100),
        ("MTR0000000003 x (85.99%)", None, 85.99, 85, 85),
        ("MTR0000000002 x (5.00%)", "bad_shape", None, None, None),
        ("MTR0000000001 x (95,50%)", "bad_number", None, None, None),
        ("MTR0000000001 x (1.0e2%)", "bad_number", None, None, None),
        ("MTR0000000001 x (95.50d%)", "bad_number", None, None, None),
        ("MTR0000000002 (x) (95.00%)", "bad_shape", None, None, None),
        ("header line", "bad_shape", None, None, None),
        ("MTR0000000001 x (  .  %)", "bad_number", None, None, None),
    ],
)
def test_legacy_rules(spark, line, reason, value, score, band):
    assert one(spark, X.legacy_reason("line"), line) == reason
    if reason is None:
        assert one(spark, X.legacy_value("line"), line) == pytest.approx(value)
        assert one(spark, X.truncated_score(X.legacy_value("line")), line) == score
        assert one(spark, X.band(X.truncated_score(X.legacy_value("line"))), line) == band


@pytest.mark.parametrize(
    "text,valid",
    [("202511051608", True), ("202511311608", False), ("202513051608", False),
     ("20251105160", False), ("a", False)],
)
def test_read_time_is_strict_and_utc(spark, text, valid):
    df = spark.createDataFrame([(f"MTR0000000001;{text};RF;090",)], "line STRING")
    got = df.select(X.current_read_at("line").alias("t")).first().t
    assert (got is not None) == valid
    if valid:
        micros = df.select(
            F.unix_micros(X.current_read_at("line")).alias("m")
        ).first().m
        assert micros == 1762358880 * 1_000_000


def test_band_has_floor_and_no_ceiling(spark):
    df = spark.createDataFrame([(-5,), (85,), (86,), (999,), (None,)], "score INT")
    assert [r.b for r in df.select(X.band("score").alias("b")).collect()] == [85, 85, 86, 999, None]


@pytest.mark.parametrize(
    "line,reason,n",
    [
        ("MTR0000000001;a;b;R;e", None, 5),
        ("MTR0000000002;a;b;S;e;f;g", None, 7),
        (";;;;", None, 5),
        ("MTR0000000004;a;b;r;", None, 5),
        ("MTR0000000005;a;b;R;e;f", "bad_shape", 6),
        ("MTR0000000006;a;b;R", "bad_shape", 4),
        ("", "bad_shape", 1),
        (None, "bad_shape", None),
    ],
)
def test_registry_reason_and_field_count(spark, line, reason, n):
    assert one(spark, X.registry_reason("line"), line) == reason
    assert one(spark, X.count_fields("line"), line) == n


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("MTR0000000001;202511050130;RF;090",)], "line STRING")
        day = df.select(X.utc_date(X.current_read_at("line")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2025-11-05"
