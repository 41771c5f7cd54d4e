"""Numbering the rows of every group in order, however large a single group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.corpus import staged


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``place``, the number of a row within its group (from 0, nulls first), and
    ``places``, the number of rows in the group.

    The rows are dealt to tasks by ranges of group and order, so a large group fills many tasks.
    Each task numbers its own rows. Only the counts of a task's groups are added up.
    """
    keys = [group, *order]
    rows = staged(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()), "places"
    ).withColumn("_task", F.shiftright("_row", 33))
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    tasks = Window.partitionBy("_group")
    earlier = F.sum("_n").over(tasks.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "_group", "_in", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tasks).alias("places")
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_in"))
    return rows.join(starts, same).withColumn("place", F.col("_row") + F.col("_shift")).select(*df.columns, "place", "places")
