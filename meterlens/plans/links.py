"""How much each relay link costs, from the scores of all meters behind it.

A meter's loss is explained as the sum of the losses of the links on its route. The estimate is the
least-squares solution without negative values, with every value squared added to the sum, so that
there is exactly one. Links that no chain of shared routes connects have nothing to do with each other, so
each connected family of links is a block of its own and settled at once. Only a family above a bounded
size is dealt into several blocks. Each round then solves all blocks at the same time, given the others,
until the gradient proves the solution.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlens.functions import fields as X
from meterlens.operators.graph import connected_components
from meterlens.operators.skew import salted_join
from meterlens.plans.feeds import valid_feed
from meterlens.session import cut_lineage

BLOCK_LINKS = 2000  # links solved together, more than most families have; memory grows with the square
TOLERANCE = 0.002  # how far an estimate may lie from the exact solution

LINE = ["source_file", "line_no"]
LINK = ["snapshot", "from_id", "to_id"]
BLOCK = ["snapshot", "batch", "family", "part"]
BATCH = ["snapshot", "batch"]


def route_losses(routes: DataFrame, readings: DataFrame) -> DataFrame:
    """Route lines of meters with readings in the same snapshot, with ``loss`` = 100 - their mean score.
    The id that unprogrammed devices share is left out."""
    scores = readings.filter(F.col("meter_id") != X.FACTORY_DEFAULT_ID).groupBy("snapshot", "meter_id").agg(
        (100 - F.avg("score")).alias("loss")
    )
    return routes.select("snapshot", *LINE, "meter_id", "nodes").join(scores, ["snapshot", "meter_id"])


def route_links(lines: DataFrame) -> DataFrame:
    """One row per line and different link on it. The way from the last relay to the concentrator has an
    empty ``to_id``. ``exit`` is the last relay of the line."""
    steps = F.transform(
        "nodes", lambda node, k: F.struct(node.alias("from_id"), F.coalesce(F.get("nodes", k + 1), F.lit("")).alias("to_id"))
    )
    last = F.element_at("nodes", -1).alias("exit")
    return lines.select("snapshot", *LINE, "loss", last, F.explode(F.array_distinct(steps)).alias("link")).select(
        "snapshot", *LINE, "loss", "exit", "link.from_id", "link.to_id"
    )


def in_blocks(steps: DataFrame, block_links: int) -> DataFrame:
    """``(link, n_lines, block, no)``: each link's block, and its number in the batch of blocks that one
    call solves. A family with more than ``block_links`` links gets several blocks.

    Lines with the same exit share its link to the concentrator. So families are exits that some link
    connects, and the search for them handles exits only."""
    uses = cut_lineage(steps.groupBy(*LINK, "exit").agg(F.count(F.lit(1)).alias("n_lines")))
    links = uses.groupBy(*LINK).agg(F.sum("n_lines").alias("n_lines"), F.min("exit").alias("first"))
    meeting = uses.join(links.drop("n_lines"), LINK).select("snapshot", F.col("exit").alias("src"), F.col("first").alias("dst"))
    families = connected_components(meeting, ["snapshot"]).select(
        "snapshot", F.col("node_id").alias("first"), F.col("component").alias("family")
    )
    links = cut_lineage(links.join(families, ["snapshot", "first"]).drop("first"))
    sizes = links.groupBy("snapshot", "family").agg(F.ceil(F.count(F.lit(1)) / block_links).alias("parts"))
    days = links.groupBy("snapshot").agg(F.ceil(F.count(F.lit(1)) / block_links).alias("batches"))
    dealt = links.join(sizes, ["snapshot", "family"]).join(F.broadcast(days), "snapshot").withColumn(
        "part", F.pmod(F.xxhash64("from_id", "to_id"), F.col("parts"))
    ).withColumn("batch", F.pmod(F.xxhash64("family", "part"), F.col("batches")))
    in_batch = Window.partitionBy(*BATCH).orderBy("family", "part", "from_id", "to_id")
    return dealt.select(*LINK, "n_lines", *BLOCK[1:], (F.row_number().over(in_batch) - 1).alias("no"))


def smallest_nonnegative(h: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The z >= 0 with the smallest z'hz / 2 - q'z, for a positive definite ``h``.

    Guesses which values are zero, solves for the rest, and swaps those with the wrong sign: all at
    once while that makes them fewer, else only the last, which always ends."""
    free = np.ones(len(q), bool)
    fewest, patience = len(q) + 1, 3
    slack = 1e-10 * (1 + np.abs(q).max())
    while True:
        z = np.zeros(len(q))
        z[free] = np.linalg.solve(h[np.ix_(free, free)], q[free])
        wrong = np.where(free, z, h @ z - q) < -slack
        n = int(wrong.sum())
        if not n:
            return np.maximum(z, 0)
        if n < fewest:
            fewest, patience = n, 3
        elif patience:
            patience -= 1
        else:
            wrong[: np.flatnonzero(wrong)[-1]] = False
        free ^= wrong


def _solve(pairs: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """New losses of the links of a batch of blocks, the squared gradient where they started, and how far
    the step turns back on the one before.

    ``pairs (a, b, weight)`` count the lines that use links a and b, each as often as it has blocks:
    so much can every block change without all of them together overshooting."""
    links, pairs = links.sort_values("no"), pairs.sort_values("a")
    start, rest = links["start"].to_numpy(), links["rest"].to_numpy()
    a, b, weight = (pairs[name].to_numpy() for name in ("a", "b", "weight"))
    slope = start - rest
    slope = np.where(start > 0, slope, np.minimum(slope, 0))
    new = np.empty(len(links))
    firsts = np.flatnonzero(~links.duplicated(["family", "part"]).to_numpy())
    ends = np.append(firsts[1:], len(links))
    for first, end, low, high in zip(firsts, ends, np.searchsorted(a, firsts), np.searchsorted(a, ends)):
        shared = np.zeros((end - first, end - first))
        shared[a[low:high] - first, b[low:high] - first] = weight[low:high]
        pull = rest[first:end] + shared @ start[first:end]
        new[first:end] = smallest_nonnegative(shared + np.eye(end - first), pull)
    step = new - links["link_loss"].to_numpy()
    return links.assign(link_loss=new, step=step, slope=slope**2, turn=(start - new) * step)


def _named(solved: DataFrame) -> DataFrame:
    return solved.select("snapshot", "from_id", F.nullif("to_id", F.lit("")).alias("to_id"), "link_loss", "n_lines")


def link_losses(lines: DataFrame, block_links: int = BLOCK_LINKS, tolerance: float = TOLERANCE) -> DataFrame:
    """``(snapshot, from_id, to_id, link_loss, n_lines)`` for ``lines (snapshot, source_file, line_no,
    nodes, loss)``; ``to_id`` is NULL for the way to the concentrator."""
    steps = cut_lineage(route_links(lines))
    links = cut_lineage(in_blocks(steps, block_links).withColumns({"link_loss": F.lit(0.0), "start": F.lit(0.0)}))
    placed = salted_join(steps, links.select(*LINK, *BLOCK[1:], "no"), LINK, LINE)
    by_block = placed.groupBy(*LINE, *BLOCK).agg(F.collect_list("no").alias("nos"))  # no longer than a route
    spread = cut_lineage(by_block.groupBy(*LINE).agg(F.count(F.lit(1)).alias("blocks")))
    apart = spread.filter("blocks > 1").isEmpty()  # no block depends on another: one round is exact
    pairs = (
        by_block.join(spread, LINE).select(*BLOCK, "nos", "blocks", F.explode("nos").alias("a"))
        .select(*BLOCK, "blocks", "a", F.explode("nos").alias("b"))
        .groupBy(*BLOCK, "a", "b").agg(F.sum("blocks").cast("double").alias("weight"))
    )
    pairs = cut_lineage(pairs)
    names = [*links.columns, "step", "slope", "turn"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.schema) + ", step double, slope double, turn double"
    pace = 1.0
    while True:
        known = salted_join(steps, links.select(*LINK, "start"), LINK, LINE)
        rests = known.groupBy(*LINE).agg((F.first("loss") - F.sum("start")).alias("rest"))
        rest = steps.join(rests, LINE).groupBy(*LINK).agg(F.sum("rest").alias("rest"))
        state = links.join(rest, LINK)
        solved = pairs.groupBy(*BATCH).cogroup(state.groupBy(*BATCH)).applyInPandas(lambda p, s: _solve(p, s)[names], schema)
        solved = cut_lineage(solved)
        if apart:
            return _named(solved)
        # the sum to minimise curves so much that no solution is further off than its gradient is long
        days = solved.groupBy("snapshot").agg(F.sqrt(F.sum("slope")).alias("far"), F.sum("turn").alias("turn"))
        far, turn = days.agg(F.max("far"), F.sum("turn")).first()
        if (far or 0) <= tolerance:
            return _named(solved)
        # Nesterov's momentum: start further along the last step, unless it turned back
        before = 1.0 if turn > 0 else pace
        pace = (1 + (1 + 4 * before**2) ** 0.5) / 2
        ahead = F.greatest(F.lit(0.0), F.col("link_loss") + (before - 1) / pace * F.col("step"))
        links = solved.withColumn("start", ahead).drop("step", "slope", "turn")


def link_loss_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and relay link: the points of score that it costs, and the route lines that use it."""
    return link_losses(route_losses(valid_feed(spark, root, "routes", ("snapshot",)), valid_feed(spark, root, "current")))
