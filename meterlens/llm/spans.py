"""Spans found in texts: their schema, and digests that compare two runs of a search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points, ``end`` is exclusive; ``rank`` orders the kinds.
SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def row(start: int, end: int, kind: str, kinds: Sequence[str]) -> dict:
    return {"start": start, "rank": kinds.index(kind), "kind": kind, "end": end}


def joined(found: list[tuple[int, int, str]]) -> list[list[int]]:
    """The stretches that ``(start, end, kind)`` spans cover together, in order."""
    out: list[list[int]] = []
    for start, end, _ in sorted(found):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then rank, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digests(found: DataFrame, base: Sequence[str]) -> DataFrame:
    """One row per document: how many spans of each base kind, a digest of these spans, and the
    text form of all spans. ``found`` has ``(doc_id, spans)``."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
