"""Rejected lines whose fault is plain, put right and checked again.

Each feed has a chain of repairs. Every one is tried alone on the line as delivered, and the first that
makes it valid for its feed counts. Many of these lines hold low scores, which would otherwise be
missing from the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions import fields as X
from meterlens.operators import parse
from meterlens.plans.feeds import parsed, with_feeds
from meterlens.sources import layout as L

SCORE_WIDTH = 3
LEGACY_WIDTH = 7


def _without_delimiter(line: Column) -> Column:
    return F.when(line.endswith(";"), F.substring(line, F.lit(1), F.length(line) - 1))


def _padded(text: Column, width: int) -> Column:
    """Text that starts with a digit and is too short, with zeros before it."""
    return F.when(text.rlike("^[0-9]") & (F.length(text) < width), F.lpad(text, width, "0"))


def _padded_score(line: Column) -> Column:
    # a line with more or fewer than four fields can't become valid this way
    return F.when(X.count_fields(line) == 4, F.concat(F.substring_index(line, ";", 3), F.lit(";"), _padded(X.field(line, 4), SCORE_WIDTH)))


def _value(line: Column) -> Column:
    return F.substring(line, F.instr(line, "(") + 1, F.length(line))


def _with_value(line: Column, value: Column) -> Column:
    return F.when(F.instr(line, "(") > 0, F.concat(F.substring(line, F.lit(1), F.instr(line, "(")), value))


REPAIRS = {
    "registry": {"delimiter": _without_delimiter},
    "routes": {"delimiter": _without_delimiter},
    "current": {"delimiter": _without_delimiter, "padding": _padded_score},
    "legacy": {
        "padding": lambda line: _with_value(line, _padded(_value(line), LEGACY_WIDTH)),
        "comma": lambda line: _with_value(line, F.regexp_replace(_value(line), "^([^,]*),", "$1.")),
    },
}
REASONS = {
    "registry": X.registry_reason, "routes": X.route_reason, "current": X.current_reason, "legacy": X.legacy_reason,
}


def with_repairs(rejects: DataFrame, feed: str) -> DataFrame:
    """``rejects`` of a feed with ``repair`` (its name) and ``repaired_line``, both NULL where none helps.
    NULL lines can't be repaired."""
    tries = {name: repair(F.col("line")) for name, repair in REPAIRS[feed].items()}
    works = [(name, line, line.isNotNull() & REASONS[feed](line).isNull()) for name, line in tries.items()]
    first = F.coalesce(*(F.when(ok, F.struct(F.lit(name).alias("repair"), line.alias("line"))) for name, line, ok in works))
    return rejects.withColumn("_first", first).select(
        *rejects.columns, F.col("_first.repair").alias("repair"), F.col("_first.line").alias("repaired_line")
    )


def _repaired_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: with_repairs(parse.rejects(parsed(spark, root, feed), feed), feed) for feed in L.FEED_ORDER}


def reject_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of all feeds with the repair that makes it valid, if there is one."""
    columns = ["feed", "source_file", "line_no", "line", "repair", "repaired_line"]
    return reduce(DataFrame.unionByName, [df.select(columns) for df in _repaired_feeds(spark, root).values()])


def write_repaired_tables(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Writes each feed's repaired lines as typed records to ``<out_root>/repaired_<feed>``, apart from those
    valid as delivered, and all other rejects to ``<out_root>/quarantine``; returns the paths."""
    out, paths, rest = out_root.rstrip("/"), {}, []
    for feed, lines in _repaired_feeds(spark, root).items():
        paths[feed] = f"{out}/repaired_{feed}"
        mended = lines.filter("repair IS NOT NULL").select("snapshot", "source_file", "line_no", "repair", F.col("repaired_line").alias("line"))
        parse.classify(mended, feed).drop("reason").write.mode("errorifexists").parquet(paths[feed])
        rest.append(lines.filter("repair IS NULL").select("feed", "reason", "source_file", "line_no", "line"))
    paths["quarantine"] = f"{out}/quarantine"
    reduce(DataFrame.unionByName, rest).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


# --- reference SQL ------------------------------------------------------------------------

REJECT_REPAIR_SQL = with_feeds(
    "t AS (SELECT feed, source_file, line_no, line, 'delimiter' AS repair, 1 AS n, left(line, length(line) - 1) AS l "
    "    FROM all_rejects WHERE feed <> 'legacy' AND ends_with(line, ';') "
    "  UNION ALL SELECT feed, source_file, line_no, line, 'padding', 2, "
    "    regexp_replace(regexp_replace(line, ';([0-9])$', ';0\\1'), ';([0-9].)$', ';0\\1') FROM all_rejects WHERE feed = 'current' "
    "  UNION ALL SELECT feed, source_file, line_no, line, 'padding', 2, string_split(line, '(')[1] || '(' || "
    "    lpad(string_split(line, '(')[2], 7, '0') FROM all_rejects "
    "    WHERE feed = 'legacy' AND regexp_matches(line, '^[^(]*[(][0-9][^(]{0,5}$') "
    "  UNION ALL SELECT feed, source_file, line_no, line, 'comma', 3, regexp_replace(line, '([(][^,]*),', '\\1.') "
    "    FROM all_rejects WHERE feed = 'legacy'), "
    "ok AS (SELECT *, string_split(l, ';') AS f, string_split(l, '(') AS p FROM t WHERE l <> line), "
    "good AS (SELECT * FROM ok WHERE CASE feed WHEN 'registry' THEN len(f) IN (5, 7) "
    "  WHEN 'routes' THEN list_bool_and(list_transform(f, lambda x: length(x) = 13)) "
    "  WHEN 'current' THEN len(f) = 4 AND length(f[1]) = 13 AND regexp_matches(f[4], '^ *[+-]?[0-9]+ *$') AND length(f[4]) = 3 "
    "  ELSE len(p) = 2 AND length(p[2]) IN (7, 8) AND regexp_matches(p[2], '^ *[+-]?[0-9]*\\.?[0-9]* *..$') "
    "    AND try_cast(left(p[2], length(p[2]) - 2) AS DOUBLE) IS NOT NULL END) "
    "SELECT r.feed, r.source_file, r.line_no, r.line, arg_min(g.repair, n), arg_min(l, n) "
    "FROM all_rejects r LEFT JOIN good g USING (source_file, line_no) GROUP BY ALL"
)
