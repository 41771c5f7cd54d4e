"""Aggregates, joins and rankings over classified feeds.

Design rules, chosen for data where one meter id (the factory default) may hold a third of
all readings:

* Aggregate before joining. Per-meter totals are computed once per (snapshot, meter) with
  partial (map-side) aggregation, so joins see one row per key on both sides and a hot
  meter costs one row, not millions.
* Rank by histogram. "1 + number of rows with a larger value" is computed from the
  distribution of values, a small table, instead of a window over a whole snapshot.
* Sum products exactly. Means of products add DECIMAL(38,0) values, so no BIGINT overflow
  can occur however large the totals grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def meter_totals(routes: DataFrame, keys: Sequence[str] = ("snapshot",)) -> DataFrame:
    """Per meter: total_impact and total_vulnerability (sums over its valid route lines,
    only the first id of a line earns) and n_lines."""
    return routes.groupBy(*_keys(keys), "meter_id").agg(
        F.sum("impact").cast("bigint").alias("total_impact"),
        F.sum("vulnerability").cast("bigint").alias("total_vulnerability"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def meter_phase(registry: DataFrame) -> DataFrame:
    """A meter's phase in a snapshot: that of its valid registry record with the greatest
    (source_file, line_no). One row per (snapshot, meter_id)."""
    return registry.groupBy("snapshot", "meter_id").agg(
        F.max_by("phase", F.struct("source_file", "line_no")).alias("phase")
    )


def reading_stats(readings: DataFrame, keys: Sequence[str] = ("snapshot",)) -> DataFrame:
    """Per meter: n_readings, sum_score, min_score, max_score over valid readings."""
    return readings.groupBy(*_keys(keys), "meter_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("score").cast("bigint").alias("sum_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def exact_mean(total: Column, count: Column) -> Column:
    """A DECIMAL sum divided by a count as DOUBLE; NULL when the count is zero."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def score_impact_sums(
    readings: DataFrame, totals: DataFrame, keys: Sequence[str] = ("snapshot",)
) -> DataFrame:
    """Per key group: n_products (matched readings) and product_sum = sum of score times the
    meter's total impact, as DECIMAL(38,0).

    Readings are reduced to one row per meter before the join, which is exact because
    sum(score * total) over a meter's readings is total * sum(score).
    """
    k = _keys(keys)
    per_meter = readings.groupBy(*k, "meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("decimal(38,0)")).alias("s")
    )
    joined = per_meter.join(totals.select(*k, "meter_id", "total_impact"), k + ["meter_id"])
    return joined.groupBy(*k).agg(
        F.sum("n").alias("n_products"),
        F.sum((F.col("s") * F.col("total_impact")).cast("decimal(38,0)")).alias("product_sum"),
    )


def vulnerability_impact_products(totals: DataFrame) -> DataFrame:
    """Per meter: product = total_vulnerability x total_impact as DECIMAL(38,0): sums are
    multiplied, not per-line products."""
    return totals.withColumn(
        "product",
        (
            F.col("total_vulnerability").cast("decimal(38,0)")
            * F.col("total_impact").cast("decimal(38,0)")
        ).cast("decimal(38,0)"),
    )


def value_ranks(
    df: DataFrame,
    part: Sequence[str],
    value: str,
    descending: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Distribution of ``value`` within each ``part`` group, one row per distinct value:
    n (rows with the value), before (rows strictly ahead of it in the order), group_n.

    With ``descending``, 'ahead' means larger, so rank = 1 + before. The window runs over
    distinct values only, never over the rows themselves. ``weight`` names a column of row
    counts when ``df`` is already aggregated.
    """
    p = _keys(part)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    hist = df.groupBy(*p, value).agg(n.cast("bigint").alias("n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*p).orderBy(order)
    return hist.select(
        *p,
        value,
        "n",
        F.coalesce(
            F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("n").over(Window.partitionBy(*p)).alias("group_n"),
    )


def rank_by_value(
    df: DataFrame,
    part: Sequence[str],
    value: str,
    rank_col: str = "rank",
    bounded_values: bool = False,
) -> DataFrame:
    """Adds ``rank_col`` = 1 + rows of the same group with a strictly larger ``value``
    (ties share a rank).

    Many rows share popular values, so the join back is skewed on the value. When the
    value has a bounded domain (``bounded_values``, such as three-character scores) the
    distribution is broadcast; otherwise adaptive execution picks the join at run time
    from its measured size and splits skewed partitions."""
    p = _keys(part)
    ranks = value_ranks(df, p, value).select(
        *p, value, (F.col("before") + 1).alias(rank_col)
    )
    if bounded_values:
        ranks = F.broadcast(ranks)
    return df.join(ranks, p + [value])


def exact_quantiles(
    df: DataFrame,
    part: Sequence[str],
    value: str,
    qs: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of an integer column per group: the q-quantile is the smallest value v
    with at least ceil(q * n) rows <= v. Computed from the per-value histogram, so a group
    of any size costs one row per distinct value."""
    p = _keys(part)
    ranks = value_ranks(df, p, value, descending=False, weight=weight).withColumn(
        "upto", F.col("before") + F.col("n")
    )
    aggs = [F.first("group_n").alias("n_rows")]
    for name, q in qs.items():
        need = F.ceil(F.lit(q) * F.col("group_n"))
        aggs.append(F.min(F.when(F.col("upto") >= need, F.col(value))).alias(name))
    return ranks.groupBy(*p).agg(*aggs)
