"""Joins that stay balanced when one key holds a large share of the rows.

A row-level join of readings to per-meter values sends every reading of a meter to one
task; the factory-default meter alone can hold a third of all readings. The hottest keys
are those above a share of all rows (so there are few, and broadcasting them is safe), their rows are spread over ``buckets`` salted sub-keys, and the matching rows of
the one-row-per-key side are replicated once per bucket. Other keys join unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
HOT = "_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.001) -> DataFrame:
    """The keys that hold more than ``share`` of all rows: fewer than 1 / ``share`` of them, and
    the same ones however often the result is computed."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return counts.join(F.broadcast(total), F.col("_n") > F.col("_total") * share).select(*keys, F.lit(True).alias(HOT))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    buckets: int = 32,
    hot_share: float = 0.001,
) -> DataFrame:
    """Joins ``big`` (many rows per key, possibly skewed) to ``small`` (one row per key).

    ``salt_cols`` identify a row of ``big`` (for example source_file, line_no); their hash
    picks the bucket, so the split is deterministic and survives task retries.
    """
    k = list(keys)
    hot = F.broadcast(hot_keys(big, k, hot_share))
    salted_big = big.join(hot, k, "left").withColumn(
        SALT,
        F.when(
            F.col(HOT).isNotNull(), F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))
        ).otherwise(F.lit(0)).cast("int"),
    )
    salted_small = small.join(hot, k, "left").withColumn(
        SALT,
        F.explode(
            F.when(F.col(HOT).isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    joined = salted_big.drop(HOT).join(salted_small.drop(HOT), k + [SALT], how)
    return joined.drop(SALT)
