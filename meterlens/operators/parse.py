"""Classifies feed lines: every line gets a ``reason`` (NULL when valid) and its typed values.

One classified frame feeds both the valid-row aggregates and the reject log, so each line
is split and checked once. Typed columns of invalid lines are left as computed (possibly
NULL); consumers take valid rows through :func:`valid` and rejects through :func:`rejects`.

Input frames carry ``snapshot, source_file, line_no, line`` (``file_time`` optional), as
:func:`meterlens.sources.landing.select_feed` returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions import fields as X

def _base(lines: DataFrame) -> list:
    """Input columns carried through: the line key, snapshot, line and any others."""
    return list(lines.columns)


def classify_registry(lines: DataFrame) -> DataFrame:
    """Registry lines: 5 or 7 ';'-fields. Adds fields, n_fields, meter_id (field 1),
    phase (field 4), model (2), installed (3), concentrator (5) and reason."""
    return lines.select(
        *_base(lines),
        X.split_fields("line", ";").alias("fields"),
        X.registry_reason("line").alias("reason"),
        X.field("line", 1).alias("meter_id"),
        X.field("line", 4).alias("phase"),
        X.count_fields("line").alias("n_fields"),
        X.field("line", 2).alias("model"),
        X.field("line", 3).alias("installed"),
        X.field("line", 5).alias("concentrator"),
    )


def classify_routes(lines: DataFrame) -> DataFrame:
    """Route lines: one or more 13-character ids. Adds meter_id (first id), nodes (all ids),
    impact (ids after the first), vulnerability (all ids) and reason.

    impact and vulnerability come from the line length, exact for valid lines, so
    aggregates that do not need the hop list never split the line.
    """
    width = X.route_width_fields("line")
    return lines.select(
        *_base(lines),
        X.route_reason("line").alias("reason"),
        F.substring("line", 1, X.ID_WIDTH).alias("meter_id"),
        X.split_fields("line", ";").alias("nodes"),
        (width - 1).alias("impact"),
        width.alias("vulnerability"),
    )


def classify_current(lines: DataFrame) -> DataFrame:
    """Current-format reading lines: id;yyyyMMddHHmm;channel;score. Adds meter_id,
    read_time (as written), read_at (UTC, NULL unless a real time), channel, score, band
    and reason."""
    score = X.current_score("line")
    return lines.select(
        *_base(lines),
        X.current_reason("line").alias("reason"),
        X.field("line", 1).alias("meter_id"),
        X.field("line", 2).alias("read_time"),
        X.current_read_at("line").alias("read_at"),
        X.field("line", 3).alias("channel"),
        score.alias("score"),
        X.band(score).alias("band"),
    )


def classify_legacy(lines: DataFrame) -> DataFrame:
    """Legacy reading lines: '<id> <status> (<value>%)'. Adds meter_id (first 13
    characters), value, score (value truncated toward zero), band and reason."""
    value = X.legacy_value("line")
    return lines.select(
        *_base(lines),
        X.legacy_reason("line").alias("reason"),
        X.legacy_meter_id("line").alias("meter_id"),
        value.alias("value"),
        X.truncated_score(value).alias("score"),
        X.band(X.truncated_score(value)).alias("band"),
    )


CLASSIFIERS = {
    "registry": classify_registry,
    "routes": classify_routes,
    "current": classify_current,
    "legacy": classify_legacy,
}


def classify(lines: DataFrame, feed: str) -> DataFrame:
    return CLASSIFIERS[feed](lines)


def valid(classified: DataFrame) -> DataFrame:
    """Valid lines only."""
    return classified.filter(F.col("reason").isNull())


def rejects(classified: DataFrame, feed: str) -> DataFrame:
    """Invalid lines with their feed and reason: feed, reason, snapshot, source_file,
    line_no, line (NULL lines kept)."""
    return classified.filter(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"),
        "reason",
        "snapshot",
        "source_file",
        "line_no",
        "line",
    )
