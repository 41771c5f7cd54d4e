"""Removal of boilerplate lines that recur across many sites.

How widely a line is spread is measured by the number of distinct sites (``source``) that hold
it. A HyperLogLog sketch per line hash estimates that number; sketches merge in the
aggregation, so a line held by a third of all documents costs no more than any other. Lines
whose estimate falls near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import checkpointed, read_table, staged

MIN_SITES = 10
SKETCH_LG_K = 9  # standard error of about 4.6 %
NEAR = 0.25  # more than five standard errors


def _hashes(text: str) -> Column:
    """The 64-bit hash of each line without its outer blanks; null for a blank line."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))),
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, home)``: hashes of lines held by at least ``min_sites`` sites, and the smallest
    doc_id that holds each. ``lines`` has ``(doc_id, source, line)``."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_LG_K)).alias("sites"), F.min("doc_id").alias("home")
    )
    likely = checkpointed(spread.filter(F.col("sites") >= min_sites * (1 - NEAR)))
    clear = likely.filter(F.col("sites") > min_sites * (1 + NEAR))
    near = likely.filter(F.col("sites") <= min_sites * (1 + NEAR))
    # Joined by a key of their own, the lines are combined per site before a shuffle of their
    # own, and adaptive execution can split the join where one line holds many rows.
    exact = (
        lines.join(near.select(F.bitwise_not("line").alias("key")), F.bitwise_not(lines["line"]) == F.col("key"))
        .groupBy("line", "source").agg(F.min("doc_id").alias("home"))
        .groupBy("line").agg(F.count("source").alias("sites"), F.min("home").alias("home"))
        .filter(F.col("sites") >= min_sites)
    )
    return clear.select("line", "home").unionByName(exact.select("line", "home"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without lines that occur in ``min_sites`` or more sites.

    Each such line stays in the document with the smallest doc_id that holds it, so no text is
    lost to the corpus. All rows and columns remain; ``text`` is rewritten, ``n_chars`` is
    updated if there is one, and ``n_removed_lines`` is added (or replaced). Lines are compared
    without outer blanks. Blank lines and lines of documents without a doc_id stay. A null text
    stays null; a null source counts as no site.
    """
    lines = staged(
        docs.select("doc_id", "source", F.explode(F.array_distinct(_hashes("text"))).alias("line")).filter(
            F.col("line").isNotNull() & F.col("doc_id").isNotNull()
        ),
        "lines",
    )
    spread = checkpointed(widespread_lines(lines, min_sites))
    # one row per document: its own lines that go
    going = (
        lines.join(spread, "line").filter(F.col("doc_id") != F.col("home"))
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_going"))
    )
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), _hashes("text").alias("hash"))
    stay = F.filter(pairs, lambda p: ~F.coalesce(F.array_contains("_going", p["hash"]), F.lit(False)))
    kept = F.array_join(F.transform(stay, lambda p: p["line"]), "\n")
    out = docs.join(going, docs["doc_id"] == going["_id"], "left").withColumns({
        "n_removed_lines": F.when(F.col("_going").isNull(), 0).otherwise(F.size(pairs) - F.size(stay)).cast("long"),
        "_kept": F.when(F.col("_going").isNull(), F.col("text")).otherwise(kept),
    })
    columns = [F.col("_kept").alias(c) if c == "text" else F.length("_kept").cast("long").alias(c) if c == "n_chars" else F.col(c)
               for c in docs.columns if c != "n_removed_lines"]
    return out.select(*columns, "n_removed_lines")


def cross_site_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without cross-site boilerplate lines."""
    return remove_widespread_lines(read_table(spark, root, "documents"))
