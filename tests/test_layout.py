"""Layout-exact file selection, on landing tables and on raw text folders."""

import os

from meterlens.plans import feeds, reports
from meterlens.sources import landing, text
from tests.compare import normalise
from tests.landing import TABLES, lines_of, write_tables

REAL = "20180128/a/b/c/d/ROU00001.CFG"
DECOYS = [
    "20180128/a/b/c/d/ROU001.CFG",
    "20180128/a/b/c/d/rou00002.cfg",
    "20180128/a/ROU00003.CFG",
    "20180128/a/b/c/d/ROU00001.CFG.bak",
    "ROU/old/X.CFG",
    "2018012/a/b/c/d/ROU00001.CFG",
]


def test_file_selection_on_landing_tables(spark, tmp_path):
    route_rows = lines_of(REAL, ["MTR0000000001"]) + lines_of("ROU/DC1.CFG", ["MTR0000000001"])
    for path in DECOYS:
        route_rows += lines_of(path, ["MTR0000000001"])
    legacy_rows = lines_of("COM/C1_20180128.TXT", ["x (95.00%)"]) + lines_of(
        "COM/archive/C1.TXT", ["x (95.00%)"]
    ) + lines_of("COM/C1.txt", ["x (95.00%)"])
    root = write_tables(spark, str(tmp_path), {"route_lines": route_rows, "legacy_lines": legacy_rows})
    sel = {(r.source_file, r.feed, r.snapshot) for r in feeds.snapshot_file_selection(spark, root).collect()}
    assert (REAL, "routes", "20180128") in sel
    assert ("ROU/DC1.CFG", "routes", None) in sel
    assert ("COM/C1_20180128.TXT", "legacy", None) in sel
    for path in DECOYS + ["COM/archive/C1.TXT", "COM/C1.txt"]:
        assert any(s == path and f is None for s, f, _ in sel), path
    parsed = feeds.route_parse(spark, root)
    assert sorted(r.source_file for r in parsed.collect()) == sorted(["ROU/DC1.CFG", REAL])


def test_text_scans_read_exact_layout(spark, tmp_path):
    base = tmp_path / "feeds"
    for rel, body in [
        (REAL, "MTR0000000001;MTR0000000002\r\nMTR0000000003\r\n\r\n"),
        (DECOYS[0], "MTR0000000009\n"),
        (DECOYS[1], "MTR0000000009\n"),
        (DECOYS[2], "MTR0000000009\n"),
        ("ROU/DC1.CFG", "MTR0000000004\n"),
        ("ROU/old/X.CFG", "MTR0000000009\n"),
    ]:
        path = base / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(body.encode())
    snap = text.scan_snapshot(spark, str(base), "routes", "20180128").collect()
    assert sorted(r.line for r in snap) == ["", "MTR0000000001;MTR0000000002", "MTR0000000003"]
    assert {r.source_file for r in snap} == {REAL}
    assert {r.snapshot for r in snap} == {"20180128"}
    flat = text.scan_flat(spark, str(base), "routes").collect()
    assert [(r.source_file, r.line) for r in flat] == [("ROU/DC1.CFG", "MTR0000000004")]


def test_landed_folder_gives_the_same_report_as_its_tables(spark, small, tmp_path):
    """Files written out from the landing tables are landed again, with numbered lines."""
    tables = {}
    for table in TABLES:
        rows = spark.read.parquet(f"{small}/{table}.parquet").dropDuplicates(["source_file", "line_no"]).collect()
        for r in rows:
            tables.setdefault(table, {}).setdefault(r.source_file, {})[r.line_no] = r.line or ""
        for path, lines in tables[table].items():
            target = tmp_path / "feeds" / path
            os.makedirs(target.parent, exist_ok=True)
            target.write_bytes("".join(f"{lines.get(i, '')}\r\n" for i in range(1, max(lines) + 1)).encode())
    text.land_folder(spark, str(tmp_path / "feeds"), str(tmp_path / "landing"), line_end="\r\n")
    counted = ["phase_report", "impact_report", "current_band_report", "legacy_band_report"]
    for job in counted:
        got, want = (
            normalise(getattr(reports, job)(spark, root).filter("section <> 'rejects'").collect())
            for root in (str(tmp_path / "landing"), small)
        )
        assert got == want, job


def test_report_of_one_snapshot(spark, small):
    full = reports.report_rows(spark, small, "current_score_impact_report")
    day = full.agg({"snapshot": "max"}).first()[0]
    one = reports.report_rows(spark, small, "current_score_impact_report", day)
    assert normalise(one.collect()) == normalise(full.filter(full.snapshot == day).collect())
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert f"StringStartsWith(source_file,{day}/)" in plan


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, tmp_path):
    """The texts are made up for the test; some hold a lone carriage return."""
    files = {
        REAL: [f"line {k}" + "x" * (k % 50) + "\r" * (k % 7 == 0) for k in range(5000)],
        "20180128/a/b +%/é d/d/ROU00002.CFG": ["", "a\rb", ""],
        "ROU/EMPTY.CFG": [],
        "ROU/DC1.CFG": ["only"],
        DECOYS[2]: ["unread"],
    }
    for path, lines in files.items():
        target = tmp_path / "feeds" / path
        os.makedirs(target.parent, exist_ok=True)
        target.write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "feeds" / "ROU/OPEN.CFG").write_bytes(b"first\nlast without end")
    files["ROU/OPEN.CFG"] = ["first", "last without end"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = text.landing_rows(spark, str(tmp_path / "feeds"), "routes")
        assert spark.read.text(str(tmp_path / "feeds" / REAL)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.source_file, r.line_no, r.line) for r in rows.collect())
    assert got == sorted((path, k + 1, line) for path, lines in files.items() if path != DECOYS[2] for k, line in enumerate(lines))


def test_one_day_of_landed_tables_is_read_alone(spark, tmp_path):
    for day in ("20180127", "20180128"):
        target = tmp_path / "feeds" / REAL.replace("20180128", day)
        os.makedirs(target.parent, exist_ok=True)
        target.write_text(f"MTR00{day}\n")
    rows = text.landing_rows(spark, str(tmp_path / "feeds"), "routes")
    landing.write_by_day(rows, f"{tmp_path}/landing/route_lines.parquet")
    lines = landing.feed_lines(spark, str(tmp_path / "landing"), "routes", snapshot="20180128")
    assert [r.line for r in lines.collect()] == ["MTR0020180128"]
    assert "PartitionFilters: [isnotnull(day" in lines._jdf.queryExecution().executedPlan().toString()
    assert len(lines.inputFiles()) == 2  # what the table holds; the filter above picks one of them


def test_file_names_are_worked_out_once_for_each_block(spark, tmp_path):
    """Not for each line: the stored lines carry the path as it was given."""
    os.makedirs(tmp_path / "feeds" / "ROU")
    (tmp_path / "feeds" / "ROU" / "a+b %41.CFG").write_text("one\ntwo\n")
    rows = text.landing_rows(spark, str(tmp_path / "feeds"), "routes")
    assert sorted((r.source_file, r.line_no, r.line) for r in rows.collect()) == [("ROU/a+b %41.CFG", 1, "one"), ("ROU/a+b %41.CFG", 2, "two")]
    assert "source_file:string" not in rows._jdf.queryExecution().executedPlan().toString()
