"""Writes small landing tables for tests: rows of (source_file, line_no, line, file_time)."""

from __future__ import annotations

import datetime as dt

LANDING_SCHEMA = "source_file STRING, line_no INT, line STRING, file_time TIMESTAMP"
TABLES = ("registry_lines", "route_lines", "reading_lines", "legacy_lines")
LANDED = dt.datetime(2025, 11, 4, 1, 0, 0)


def lines_of(path: str, texts: list, landed=LANDED) -> list[tuple]:
    """Rows for one file, numbered from 1."""
    return [(path, i + 1, t, landed) for i, t in enumerate(texts)]


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    for table in (*TABLES, "winter_reading_lines"):
        rows = tables.get(table, [])
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{table}.parquet"
        )
    return root
