"""Link losses against a plain solver, and dropout forecasts against counting and against what happened."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.functions import fields as X
from meterlens.plans import dropouts, links
from tests.landing import lines_of, write_tables


def node(k) -> str:
    return f"MTR{k:010d}"


# --- link losses --------------------------------------------------------------------------


def plain_losses(lines: list[tuple[list[str], float]]) -> dict[tuple, float]:
    """One link at a time, over and over."""
    uses = [set(zip(nodes, [*nodes[1:], None])) for nodes, _ in lines]
    names = sorted({u for use in uses for u in use}, key=str)
    table = np.array([[name in use for name in names] for use in uses], float)
    values, rest = np.zeros(len(names)), np.array([loss for _, loss in lines])
    for _ in range(3000):
        for k in range(len(names)):
            column = table[:, k]
            new = max(0.0, (column @ rest + column.sum() * values[k]) / (column.sum() + 1))
            rest -= column * (new - values[k])
            values[k] = new
    return dict(zip(names, values))


@pytest.mark.parametrize("block_links", [12, 1000])
def test_link_losses_equal_a_plain_solver(spark, block_links):
    chosen = random.Random(3)
    lines = [([node(k)], 30.0) for k in range(2)] + [([node(0), node(1), node(0), node(1)], 20.0), ([node(3)], -50.0)]
    lines += [([node(chosen.randrange(12)) for _ in range(chosen.randint(1, 5))], chosen.uniform(-5, 60)) for _ in range(25)]
    rows = [("20251103", f"20251103/z/s/f/DC{k % 2}/ROU00001.CFG", k, nodes, loss) for k, (nodes, loss) in enumerate(lines)]
    rows += [("20251104", "20251104/z/s/f/DC1/ROU00001.CFG", 1, [node(0)], 8.0)]
    df = spark.createDataFrame(rows, "snapshot string, source_file string, line_no int, nodes array<string>, loss double")
    got = {(r.snapshot, r.from_id, r.to_id): r for r in links.link_losses(df, block_links, tolerance=0.05).collect()}
    assert got.pop(("20251104", node(0), None)).link_loss == pytest.approx(4, abs=0.05)
    exact = plain_losses(lines)
    assert {k[1:] for k in got} == set(exact)
    for (_, *link), r in got.items():
        assert r.link_loss == pytest.approx(exact[tuple(link)], abs=0.05) and r.link_loss >= 0
        assert r.n_lines == sum(tuple(link) in set(zip(n, [*n[1:], None])) for n, _ in lines)


def test_links_that_share_routes_are_solved_together(spark):
    """Many small families behind one concentrator, which together exceed a block."""
    rows = [
        ("20251103", "20251103/z/s/f/DC1/ROU00001.CFG", 10 * k + j, [node(100 * k + j), node(100 * k + 50 + j % 2), node(100 * k)], 12.0)
        for k in range(20) for j in range(1, 7)
    ]
    df = spark.createDataFrame(rows, "snapshot string, source_file string, line_no int, nodes array<string>, loss double")
    steps = links.route_links(df)
    blocks = links.in_blocks(steps, 12)
    assert blocks.count() == 20 * 9
    per_line = steps.join(blocks, links.LINK).groupBy("line_no").agg(F.countDistinct(*links.BLOCK[1:]).alias("n"))
    assert {r.n for r in per_line.collect()} == {1}


def test_only_routes_of_scored_meters_count(spark, tmp_path):
    day = "20251103/z/s/f/DC1"
    routes = [f"{node(1)};{node(2)}", node(3), X.FACTORY_DEFAULT_ID, f"{node(1)};"]
    scores = [f"{node(1)};;;090", f"{node(1)};;;070", f"{X.FACTORY_DEFAULT_ID};;;010", f"{node(3)};;;9.5"]
    root = write_tables(spark, str(tmp_path), {
        "route_lines": lines_of(f"{day}/ROU00001.CFG", routes) * 2 + lines_of("ROU/1.CFG", [node(1)]),
        "reading_lines": lines_of(f"{day}/COM00001.NEW", scores) + lines_of("20251104/z/s/f/DC1/COM00001.NEW", [f"{node(3)};;;090"]),
    })
    got = links.link_loss_estimate(spark, root).collect()
    # a loss of 20 over two links, each held back by its own square: 20 / 3
    assert {(r.from_id, r.to_id, round(r.link_loss, 3), r.n_lines) for r in got} == {
        (node(1), node(2), 6.667, 1), (node(2), None, 6.667, 1)
    }
    assert links.link_loss_estimate(spark, write_tables(spark, str(tmp_path / "empty"), {})).count() == 0


def test_solver_meets_the_conditions_of_a_minimum():
    numbers = np.random.default_rng(5)
    for n in (1, 7, 60):
        a = (numbers.random((2 * n, n)) < 0.3).astype(float)
        h, q = a.T @ a + np.eye(n), numbers.normal(size=n) * 50
        z = links.smallest_nonnegative(h, q)
        slope = h @ z - q
        assert (z >= 0).all() and (slope > -1e-6).all() and np.abs(slope[z > 0]).max(initial=0) < 1e-6


# --- dropouts -----------------------------------------------------------------------------


def test_chances_are_shares_of_earlier_weeks(spark):
    chosen, past = random.Random(2), 30
    seen = {m: {d for d in range(past + 7) if chosen.random() < m / 40} for m in range(40)}
    rows = spark.createDataFrame([(str(m), d) for m, days in seen.items() for d in days for _ in range(2)], "meter_id string, no int")
    masks = dropouts.report_masks(rows, past)
    assert {int(r.meter_id): r.in_week for r in masks.collect()} == {m: max(days) >= past for m, days in seen.items() if days}
    counts = {}
    for days in seen.values():
        for start in range(7, past - 6):
            before = [d for d in days if start - 7 <= d < start]
            if before:
                tally = counts.setdefault((start - 1 - max(before), len(before)), [0, 0])
                tally[0] += 1
                tally[1] += not any(start <= d < start + 7 for d in days)
    got = dropouts.dropout_chances(masks, past).collect()
    assert {(r.silent_for, r.reports): [r.examples, r.dropouts] for r in got} == counts


def test_forecast_beats_any_constant_and_ignores_the_week(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    rows = dropouts.meter_dropout_forecast(spark, root).collect()
    happened = np.array([r.dropped_out for r in rows], float)
    chance = np.array([r.dropout_chance for r in rows])
    share = happened.mean()
    assert ((chance - happened) ** 2).mean() < 0.8 * share * (1 - share)
    # the same files, but nothing readable in those of the last week
    readings = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("reading_lines", "winter_reading_lines")}
    for table, lines in readings.items():
        emptied = F.when(F.col("source_file") < "20251201", F.col("line"))
        lines.withColumn("line", emptied).write.parquet(f"{tmp_path}/{table}.parquet")
    silent = dropouts.meter_dropout_forecast(spark, str(tmp_path)).collect()
    assert {r.meter_id: r.dropout_chance for r in silent} == {r.meter_id: r.dropout_chance for r in rows}
    assert all(r.dropped_out for r in silent)


@pytest.mark.parametrize("days,chances", [(0, []), (7, []), (8, [0.5]), (20, [0.5])])
def test_short_histories(spark, tmp_path, days, chances):
    files = [lines_of(f"202511{d + 1:02d}/z/s/f/DC1/COM00001.NEW", [f"{node(1)};;;090"]) for d in range(days)]
    root = write_tables(spark, str(tmp_path), {"reading_lines": sum(files, [])})
    assert [r.dropout_chance for r in dropouts.meter_dropout_forecast(spark, root).collect()] == chances
