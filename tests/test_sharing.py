"""Pseudonymised copies: the keyed digest, what a line keeps, and reports that stay the same."""

import base64
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from meterlens.plans import reports, sharing
from tests.compare import normalise
from tests.landing import lines_of, write_tables

SECRET = "made up for this test"
LONG_SECRET = SECRET * 9


def expected(meter_id: str, secret: str = SECRET) -> str:
    return base64.urlsafe_b64encode(hmac.digest(secret.encode(), meter_id.encode(), hashlib.sha256)).decode()[:13]


@pytest.mark.parametrize("secret", [SECRET, LONG_SECRET])
def test_pseudonyms_are_keyed_digests(spark, secret):
    ids = ["ORB0000000000", "orb0000000000", "", " ", "METER_ID", "é" * 13]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", sharing.pseudonym(F.col("id"), secret).alias("p")).collect()
    assert {r.id: r.p for r in rows} == {i: expected(i, secret) for i in ids}


def test_lines_keep_all_but_ids_and_positions(spark, tmp_path):
    a, b = "MTR0000000001", "mtr0000000002"
    day = "20251103/z/s/f/DC1"
    root = write_tables(spark, str(tmp_path), {
        "registry_lines": lines_of(f"{day}/ADD00001.CFG", [f"{a};KL;2020;R;DC1;40.1;-3.2", f"{b};KL;; S;DC1", f"{a};R", None]) * 2,
        "route_lines": lines_of(f"{day}/ROU00001.CFG", [f"{a};{b};{a}", a, f"{a};"]) + lines_of("ROU/1.CFG", [b]),
        "reading_lines": lines_of(f"{day}/COM00001.NEW", [f"{a};202511030000;PLC; 86", f"{a};202511030000;PLC;86"]),
        "winter_reading_lines": lines_of(f"{day}/COM00002.NEW", [f"{b};;;-05"]),
        "legacy_lines": lines_of("COM/1.TXT", [f"{a} of Ann Smith (95.70%)", "short(100.00%)", "none"]),
    })
    p, q = expected(a), expected(b)
    got = {(r.table_name, r.source_file[-12:], r.line_no): r.line for r in sharing.pseudonymised_feeds(spark, root, SECRET).collect()}
    assert got == {
        ("registry_lines", "ADD00001.CFG", 1): f"{p};KL;2020;R;DC1;;", ("registry_lines", "ADD00001.CFG", 2): f"{q};KL;; S;DC1",
        ("route_lines", "ROU00001.CFG", 1): f"{p};{q};{p}", ("route_lines", "ROU00001.CFG", 2): p, ("route_lines", "ROU/1.CFG", 1): q,
        ("reading_lines", "COM00001.NEW", 1): f"{p};202511030000;PLC; 86", ("winter_reading_lines", "COM00002.NEW", 1): f"{q};;;-05",
        ("legacy_lines", "COM/1.TXT", 1): f"{p}(95.70%)", ("legacy_lines", "COM/1.TXT", 2): f"{expected('short')}(100.00%)",
    }


def test_without_a_secret_ids_cannot_be_recomputed(spark, small):
    ids = [r[0] for r in spark.read.parquet(f"{small}/reading_lines.parquet").select(F.substring("line", 1, 13)).distinct().collect() if r[0]]
    lines = sharing.pseudonymised_feeds(spark, small).filter("table_name = 'reading_lines'").select(F.substring("line", 1, 13)).distinct()
    assert not {r[0] for r in lines.collect()} & {expected(i, s) for i in ids for s in ("", "None")}


def test_reports_on_the_copy_are_the_same(spark, small, tmp_path):
    sharing.write_pseudonymised_tables(spark, small, str(tmp_path), SECRET)
    before = reports.daily_report_batch(spark, small).filter("section <> 'rejects'").collect()
    after = reports.daily_report_batch(spark, str(tmp_path)).collect()
    assert {r.section for r in after} == {r.section for r in before}
    renamed = [tuple(expected(v) if k == "item" and len(v or "") == 13 else v for k, v in r.asDict().items()) for r in before]
    assert normalise(renamed) == normalise(after)
