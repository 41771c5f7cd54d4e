"""Which meters are about to fall silent for a week.

A meter's recent past is one number with a bit for each snapshot, so reports of any volume shrink to a
row per meter in one aggregation. The chance of a silent week is read off the past itself: of all
meters that looked alike at the start of an earlier week, the share that stayed silent through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import parse
from meterlens.plans.availability import reading_lines, snapshot_sequence
from meterlens.session import cut_lineage

WEEK = 7
EXAMPLE_WEEKS = 42  # starting days, latest first, of the earlier weeks to learn from: a mask holds 63 snapshots
PRIOR_WEIGHT = 5.0  # examples that the overall share counts for among those of one look


def report_masks(reported: DataFrame, past: int) -> DataFrame:
    """``(meter_id, mask, in_week)`` from ``reported (meter_id, no)``, which may repeat rows.

    Bit b of ``mask`` tells whether the meter reported b snapshots before the last of the first
    ``past`` ones; ``in_week`` whether it did in any later snapshot."""
    age = past - 1 - F.col("no")
    bit = F.when(age.between(0, EXAMPLE_WEEKS + 2 * WEEK - 1), F.call_function("shiftleft", F.lit(1).cast("long"), age.cast("int")))
    return reported.groupBy("meter_id").agg(F.coalesce(F.bit_or(bit), F.lit(0)).alias("mask"), F.max(age < 0).alias("in_week"))


def _week(mask: Column, age: Column | int) -> Column:
    """The bits of the seven snapshots that end ``age`` snapshots before the last one."""
    return F.call_function("shiftright", mask, F.lit(age) if isinstance(age, int) else age).bitwiseAND(2**WEEK - 1)


def _look(week: Column) -> list[Column]:
    """What tells meters apart: snapshots since the last report, and reports in the week."""
    lowest = week.bitwiseAND(-week)
    return [F.bit_count(lowest - 1).alias("silent_for"), F.bit_count(week).alias("reports")]


def dropout_chances(masks: DataFrame, past: int) -> DataFrame:
    """``(silent_for, reports, examples, dropouts)``: at most 28 rows, counted over all meters and earlier weeks."""
    first, last = WEEK, min(past - WEEK, WEEK + EXAMPLE_WEEKS - 1)
    ages = F.sequence(F.lit(first), F.lit(last)) if last >= first else F.array().cast("array<int>")
    examples = masks.select("mask", F.explode(ages).alias("age")).select(
        _week(F.col("mask"), F.col("age")).alias("before"), (_week(F.col("mask"), F.col("age") - WEEK) == 0).alias("dropped")
    )
    return examples.filter("before <> 0").groupBy(*_look(F.col("before"))).agg(
        F.count(F.lit(1)).alias("examples"), F.count_if("dropped").alias("dropouts")
    )


def meter_dropout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For each meter that reported in the week before the last seven snapshots: the chance, judged from
    earlier snapshots alone, that it reports in none of the seven, and whether it came to that.

    With less than two weeks of past there are no examples, and every chance is one half."""
    lines = reading_lines(spark, root)
    sequence = snapshot_sequence(lines)
    past = sequence.count() - WEEK
    reported = parse.valid(lines).select("snapshot", "meter_id").join(F.broadcast(sequence), "snapshot")  # one row a day
    masks = cut_lineage(report_masks(reported, past))  # a row per meter, so that the lines are read once
    chances = dropout_chances(masks, past)
    overall = chances.agg(((F.coalesce(F.sum("dropouts"), F.lit(0)) + 1) / (F.coalesce(F.sum("examples"), F.lit(0)) + 2)).alias("overall"))
    recent = _week(F.col("mask"), 0)
    meters = masks.filter(recent != 0).select("meter_id", *_look(recent), (~F.col("in_week")).alias("dropped_out"))
    seen = lambda name: F.coalesce(name, F.lit(0))
    chance = (seen("dropouts") + PRIOR_WEIGHT * F.col("overall")) / (seen("examples") + PRIOR_WEIGHT)
    return meters.join(F.broadcast(chances), ["silent_for", "reports"], "left").join(F.broadcast(overall)).select(
        "meter_id", chance.alias("dropout_chance"), "dropped_out"
    )
