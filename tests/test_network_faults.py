"""Outages, streaks, repairs and weak or single repeaters on small made-up networks."""

import datetime as dt
import random

import pytest

from meterlens.functions import fields as X
from meterlens.operators.graph import unavoidable_nodes
from meterlens.plans import availability, crossfeed, network, readings, repairs, reports, restatement
from tests.landing import lines_of, write_tables

FOLDER = "20251103/z/s/f/DC1"


def meter(k) -> str:
    return f"MTR{k:010d}"


def reading(k, at: dt.datetime, score="095") -> str:
    return f"{meter(k)};{at:%Y%m%d%H%M};PLC;{score}"


# --- outages ------------------------------------------------------------------------------


def test_only_common_silences_are_outages(spark, tmp_path):
    """Ten meters report every six hours for twelve days. Six of them miss the days 4 to 6, one more
    misses other days, and the shared default id is silent throughout."""
    start, texts = dt.datetime(2025, 11, 3), []
    for k in range(10):
        for step in range(48):
            day = step / 4
            if not (k < 6 and 4 <= day < 7) and not (k == 9 and 8 <= day < 11):
                texts += [reading(k, start + dt.timedelta(hours=6 * step, minutes=k))] * (1 + step % 2)
    texts += [f"{X.FACTORY_DEFAULT_ID};202511030000;PLC;095", f"{X.FACTORY_DEFAULT_ID};202511140000;PLC;095", f"{meter(0)};never;PLC;095"]
    half = len(texts) // 2
    root = write_tables(spark, str(tmp_path), {
        "reading_lines": lines_of(f"{FOLDER}/COM00001.NEW", texts[:half]),
        "winter_reading_lines": lines_of("20251120/z/s/f/DC1/COM00001.NEW", texts[half:]),
    })
    (row,) = availability.concentrator_outages(spark, root).collect()
    # the sixth meter goes last and the first one comes back first
    assert (row.concentrator, row.meters, row.max_silent) == ("DC1", 10, 6)
    assert (row.outage_start, row.outage_end) == (dt.datetime(2025, 11, 6, 18, 5), dt.datetime(2025, 11, 10, 0, 0))


# --- streaks ------------------------------------------------------------------------------


@pytest.mark.parametrize("period", [1, 3, 7, 100])
def test_streaks_are_the_same_for_any_split_of_the_days(spark, period):
    chosen, days = random.Random(1), 23
    seen = {m: sorted(chosen.sample(range(days), chosen.randint(1, days))) for m in map(meter, range(60))} | {"all": list(range(days))}
    rows = spark.createDataFrame([(m, d) for m, ds in seen.items() for d in ds * 2], "meter_id string, no int")
    got = availability.merged_runs(availability.run_summaries(rows, days, period), days, period).collect()
    for r in got:
        marks = "".join("x" if d in seen[r.meter_id] else " " for d in range(days))
        assert r.longest_streak == max(map(len, marks.split())), marks
        assert r.current_streak == len(marks) - len(marks.rstrip("x"))
    assert len(got) == len(seen)


# --- repairs ------------------------------------------------------------------------------

M1, M2 = meter(1), meter(2)
CASES = {
    "registry": [(f"{M1};A;B;R;D;", "delimiter", f"{M1};A;B;R;D"), (f"{M1};A;B;R", None, None), (f"{M1};A;B;R;D;;;;", None, None), (None, None, None)],
    "routes": [(f"{M1};{M2};", "delimiter", f"{M1};{M2}"), (f"{M1};{M2};;", None, None), (f"{M1}; {M2}", None, None), ("", None, None)],
    "current": [
        (f"{M1};202511030000;PLC;95", "padding", f"{M1};202511030000;PLC;095"), (f"{M1};202511030000;PLC;5", "padding", f"{M1};202511030000;PLC;005"),
        (f"{M1};202511030000;PLC;095;", "delimiter", f"{M1};202511030000;PLC;095"), (f"{M1};202511030000;PLC;95;", None, None),
        (f"{M1};202511030000;PLC;-5", None, None), (f"{M1};202511030000;PLC;9.5", None, None), (f"{M1};202511030000;95", None, None),
    ],
    "legacy": [
        (f"{M1} OK (5.00%)", "padding", f"{M1} OK (05.00%)"), (f"{M1} OK (95,70%)", "comma", f"{M1} OK (95.70%)"),
        (f"{M1} OK (5,00%)", None, None), (f"{M1} OK, (95,70%)", "comma", f"{M1} OK, (95.70%)"), (f"{M1} OK 95.70%)", None, None),
        (f"{M1} (OK) (5.00%)", None, None),
    ],
}


def test_each_repair_is_tried_alone_and_checked(spark, tmp_path):
    files = {
        "registry": ("registry_lines", f"{FOLDER}/ADD00001.CFG"), "routes": ("route_lines", f"{FOLDER}/ROU00001.CFG"),
        "current": ("reading_lines", f"{FOLDER}/COM00001.NEW"), "legacy": ("legacy_lines", "COM/C1.TXT"),
    }
    good = {"registry": f"{M1};A;B;R;D", "routes": M1, "current": f"{M1};202511030000;PLC;095", "legacy": f"{M1} OK (95.70%)"}
    tables = {table: lines_of(path, [good[feed], *(c[0] for c in CASES[feed])]) for feed, (table, path) in files.items()}
    root = write_tables(spark, str(tmp_path / "in"), tables)
    got = {(r.feed, r.line_no): (r.line, r.repair, r.repaired_line) for r in repairs.reject_repair(spark, root).collect()}
    assert got == {(feed, k + 2): case for feed, cases in CASES.items() for k, case in enumerate(cases)}
    paths = repairs.write_repaired_tables(spark, root, str(tmp_path / "out"))
    assert sorted(r.score for r in spark.read.parquet(paths["current"]).collect()) == [5, 95, 95]
    assert spark.read.parquet(paths["quarantine"]).count() == sum(c[1] is None for cases in CASES.values() for c in cases)


# --- repeaters ----------------------------------------------------------------------------


def test_unavoidable_nodes_equal_taking_each_out(spark):
    chosen = random.Random(3)
    for _ in range(4):
        lines = [chosen.sample(range(14), chosen.randint(1, 6)) + chosen.choices(range(14), k=chosen.choice([0, 0, 1])) for _ in range(17)]
        edges = {(a, b) for line in lines for a, b in zip(line, [*line[1:], None])}
        ways = {}
        for line in lines:
            for k, node in enumerate(line):
                ways[node] = min(ways.get(node, line[k + 1 :]), line[k + 1 :], key=len)

        def reaches(node, without):
            seen, todo = {node}, [node]
            while todo:
                at = todo.pop()
                todo += [b for a, b in edges if a == at and b != without and b not in seen]
                seen.update(b for a, b in edges if a == at and b != without)
            return None in seen

        want = {(n, cut) for n in ways for cut in ways if n != cut and not reaches(n, cut)}
        got = unavoidable_nodes(
            spark.createDataFrame([e for e in edges if e[1] is not None], "src int, dst int"),
            spark.createDataFrame(list(ways.items()), "node_id int, via array<int>"),
        )
        assert {tuple(r) for r in got.collect()} == want


def test_weak_repeaters_against_the_rest(spark, tmp_path):
    scores = {1: 50, 2: 60, 3: 90, 4: 100, 5: 80}  # 6 has none
    at = dt.datetime(2025, 11, 3)
    routes = [[1, 3], [2, 3, 5], [1, 4], [3], [4, 4], [5], [6, 3]]
    root = write_tables(spark, str(tmp_path), {
        "route_lines": lines_of(f"{FOLDER}/ROU00001.CFG", [";".join(map(meter, r)) for r in routes] + [f"{X.FACTORY_DEFAULT_ID};{meter(3)}"]),
        "reading_lines": lines_of(f"{FOLDER}/COM00001.NEW", [reading(k, at, f"{s:03d}") for k, s in scores.items()] + [f"{X.FACTORY_DEFAULT_ID};202511030000;PLC;001"]),
    })
    got = {r.repeater_id: tuple(r)[3:] for r in network.weak_repeater_search(spark, root).collect()}
    assert got == {meter(3): (2, 55.0, 3, 90.0), meter(4): (1, 50.0, 4, 82.5), meter(5): (1, 60.0, 4, 80.0)}


# --- late files and odd folders -----------------------------------------------------------


def test_late_lines_change_only_the_final_figures(spark, tmp_path):
    late = dt.datetime(2025, 11, 5, 0, 0, 1)
    root = write_tables(spark, str(tmp_path), {
        "route_lines": lines_of(f"{FOLDER}/ROU00001.CFG", [f"{M1};{M2}"]) + lines_of(f"{FOLDER}/ROU00002.CFG", [f"{M1};{M2};{M2}", f"{M2};{M1}"], late)
        + lines_of("20251104/z/s/f/DC1/ROU00001.CFG", ["bad"]),
        "reading_lines": lines_of(f"{FOLDER}/COM00001.NEW", [reading(1, late, "090")]) + lines_of(f"{FOLDER}/COM00002.NEW", [reading(2, late, "100")], late),
    })
    got = {(r.snapshot, r.item): tuple(r)[2:] for r in restatement.late_data_restatement(spark, root).collect()}
    day = "20251103"
    assert got == {
        (day, "mean_impact"): (1.0, 4 / 3, 2), (day, "mean_vulnerability"): (2.0, 7 / 3, 2),
        (day, "mean_vulnerability_impact"): (2.0, (3 * 5 + 1 * 2) / 2, 2), (day, "mean_score_impact"): (90.0, (90 * 3 + 100) / 2, 3),
        **{("20251104", item): (None, None, 0) for item in ("mean_impact", "mean_vulnerability", "mean_vulnerability_impact", "mean_score_impact")},
    }


def test_a_folder_that_is_no_date_stops_nothing(spark, tmp_path):
    odd = FOLDER.replace("20251103", "20260231")
    line = [reading(1, dt.datetime(2025, 11, 3))]
    root = write_tables(spark, str(tmp_path), {
        "reading_lines": lines_of(f"{odd}/COM00001.NEW", line) + lines_of(f"{FOLDER}/COM00001.NEW", line), "route_lines": lines_of(f"{odd}/ROU00001.CFG", [M1]),
    })
    late = {r.snapshot: (r.hours_after, r.late) for r in crossfeed.late_files(spark, root).collect()}
    assert late == {"20260231": (None, None), "20251103": (1.0, False)}
    assert {r.snapshot for r in crossfeed.snapshot_completeness(spark, root).collect()} == {"20251103"}
    assert restatement.late_data_restatement(spark, root).count() == 4


def test_readings_come_in_the_order_of_their_rank(spark, tmp_path):
    day = dt.datetime(2025, 11, 3)
    files = [(f"{FOLDER}/COM00001.NEW", ["090", "100"]), (f"{FOLDER.replace('1103', '1104')}/COM00001.NEW", ["080", "070"])]
    root = write_tables(spark, str(tmp_path), {
        "reading_lines": [row for path, scores in files for row in lines_of(path, [reading(k, day, s) for k, s in enumerate(scores)])]
    })
    assert [r.score for r in readings.readings_ranked_by_score(spark, root).collect()] == [80, 100, 90, 70]


def test_the_daily_run_writes_one_folder_a_report(spark, small, tmp_path):
    written = reports.run_snapshot_reports(spark, small, str(tmp_path), "20251105", "20251106-010000")
    assert set(written) == {p.name.rsplit("_", 1)[0] for p in tmp_path.iterdir()} == set(reports.SNAPSHOT_REPORTS)
    with pytest.raises(FileExistsError):
        reports.run_snapshot_reports(spark, small, str(tmp_path), "20251105", "20251106-010000")
