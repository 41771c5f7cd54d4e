"""Exact file layouts of the four feeds.

Feed files are delivered either in a daily snapshot tree,
``yyyyMMdd/<zone>/<substation>/<feeder>/<concentrator>/<FEED><5 chars>.<EXT>``, or in a flat
folder (``ROU/*.CFG``, ``COM/*.TXT``). Decoys sit beside the real files (wrong depth,
lower-case names, backups, archive sub-folders) and must not be read, so a path is selected
only when the whole path matches the layout: ``*`` is one folder or file-name part without
'/', ``?`` is one character, and matching is case-sensitive.

The same rules are used two ways: as Hadoop globs for scanning text folders, and as regular
expressions over the ``source_file`` column of landing tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folders of the snapshot layout below the daily folder: zone, substation, feeder and
# concentrator. The fourth of them (fifth folder of the path) is the concentrator.
SNAPSHOT_DEPTH = 4
SNAPSHOT_PREFIX = r"^([0-9]{8})/[^/]+/[^/]+/[^/]+/[^/]+/"


@dataclass(frozen=True)
class FeedLayout:
    """Where one feed's files live.

    ``snapshot_name``/``flat_path`` are regular expressions for the file name below a
    snapshot's four folders and for the whole path of flat files; ``*_glob`` are the same
    rules as Hadoop globs.
    """

    feed: str
    table: str
    separator: str
    snapshot_name: str | None = None
    snapshot_glob: str | None = None
    flat_path: str | None = None
    flat_glob: str | None = None

    def snapshot_regex(self) -> str | None:
        if self.snapshot_name is None:
            return None
        return SNAPSHOT_PREFIX + self.snapshot_name + r"\z"

    def flat_regex(self) -> str | None:
        if self.flat_path is None:
            return None
        return "^" + self.flat_path + r"\z"


REGISTRY = FeedLayout(
    feed="registry",
    table="registry_lines",
    separator=";",
    snapshot_name=r"ADD[^/]{5}\.CFG",
    snapshot_glob="ADD?????.CFG",
)
ROUTES = FeedLayout(
    feed="routes",
    table="route_lines",
    separator=";",
    snapshot_name=r"ROU[^/]{5}\.CFG",
    snapshot_glob="ROU?????.CFG",
    flat_path=r"ROU/[^/]*\.CFG",
    flat_glob="ROU/*.CFG",
)
CURRENT = FeedLayout(
    feed="current",
    table="reading_lines",
    separator=";",
    snapshot_name=r"COM[^/]{5}\.NEW",
    snapshot_glob="COM?????.NEW",
)
LEGACY = FeedLayout(
    feed="legacy",
    table="legacy_lines",
    separator="(",
    flat_path=r"COM/[^/]*\.TXT",
    flat_glob="COM/*.TXT",
)

LAYOUTS = {layout.feed: layout for layout in (REGISTRY, ROUTES, CURRENT, LEGACY)}
FEED_ORDER = ("registry", "routes", "current", "legacy")


def layout(feed: str) -> FeedLayout:
    try:
        return LAYOUTS[feed]
    except KeyError:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(LAYOUTS)}") from None


def snapshot_match(source_file: Column | str, feed: str) -> Column:
    """True when the path is a file of the feed's snapshot layout."""
    regex = layout(feed).snapshot_regex()
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    if regex is None:
        return F.lit(False)
    return F.coalesce(c.rlike(regex), F.lit(False))


def flat_match(source_file: Column | str, feed: str) -> Column:
    """True when the path is a file of the feed's flat folder."""
    regex = layout(feed).flat_regex()
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    if regex is None:
        return F.lit(False)
    return F.coalesce(c.rlike(regex), F.lit(False))


def snapshot_of(source_file: Column | str, always: bool = False) -> Column:
    """The daily folder of a snapshot-layout path (first folder, 8 digits), else NULL.

    With ``always`` the caller guarantees every path is of a snapshot layout, and the
    column is declared non-nullable; joins on it then need no not-null filter, which would
    otherwise be pushed into one consumer's scan and stop consumers sharing it."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    if always:
        return F.coalesce(F.regexp_extract(c, SNAPSHOT_PREFIX, 1), F.lit(""))
    return F.when(c.rlike(SNAPSHOT_PREFIX), F.regexp_extract(c, SNAPSHOT_PREFIX, 1))


def day_of(snapshot: Column | str) -> Column:
    """The date of a daily folder; NULL for eight digits that are no date."""
    return F.try_to_date(F.col(snapshot) if isinstance(snapshot, str) else snapshot, "yyyyMMdd")


def concentrator_of(source_file: Column | str) -> Column:
    """The fifth folder of a snapshot-layout path (the data concentrator)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.get(F.split(c, "/", -1), SNAPSHOT_DEPTH)


def selection(source_file: Column | str, feed: str, layouts: tuple[str, ...]) -> Column:
    """True when the path belongs to one of the feed's given layouts ('snapshot', 'flat')."""
    cond = F.lit(False)
    if "snapshot" in layouts:
        cond = cond | snapshot_match(source_file, feed)
    if "flat" in layouts:
        cond = cond | flat_match(source_file, feed)
    return cond


def feed_of_table(table: str, source_file: Column | str) -> Column:
    """Feed that a layout-exact scan reads a landing-table file as, or NULL.

    ``route_lines`` files may be snapshot or flat routes; the other tables hold one feed.
    """
    for spec in LAYOUTS.values():
        if spec.table == table:
            cond = selection(source_file, spec.feed, ("snapshot", "flat"))
            return F.when(cond, F.lit(spec.feed))
    raise ValueError(f"unknown landing table {table!r}")


def snapshot_glob(root: str, feed: str, snapshot: str = "*") -> str:
    """Hadoop glob of a feed's files in one snapshot (or all, with the default '*')."""
    spec = layout(feed)
    if spec.snapshot_glob is None:
        raise ValueError(f"feed {feed!r} has no snapshot layout")
    folders = "/".join(["*"] * SNAPSHOT_DEPTH)
    daily = snapshot if snapshot != "*" else "[0-9]" * 8
    return f"{root.rstrip('/')}/{daily}/{folders}/{spec.snapshot_glob}"


def flat_glob(root: str, feed: str) -> str:
    """Hadoop glob of a feed's flat-folder files."""
    spec = layout(feed)
    if spec.flat_glob is None:
        raise ValueError(f"feed {feed!r} has no flat layout")
    return f"{root.rstrip('/')}/{spec.flat_glob}"
