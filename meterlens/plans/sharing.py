"""Copies of the feeds for people outside, in which pseudonyms stand for meter ids.

A pseudonym is the start of a keyed digest (HMAC-SHA256) of the id. Only who has the secret can tell
which id it stands for; trying all ids without it leads nowhere. The same id and secret always give
the same pseudonym, in every table and run, so joins and counts stay what they were.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions import fields as X
from meterlens.operators import parse
from meterlens.plans.feeds import FEED_LAYOUTS
from meterlens.sources import landing

#: Feed of each landing table.
TABLES = {
    "registry_lines": "registry", "route_lines": "routes", "reading_lines": "current", "winter_reading_lines": "current",
    "legacy_lines": "legacy",
}
COLUMNS = ["source_file", "line_no", "line", "file_time"]

_DIGEST_BLOCK = 64  # bytes that SHA-256 reads at a time
_ONE_OFF = secrets.token_hex(32)  # serves callers that name no secret, as long as the process lives


def pseudonym(meter_id: Column, secret: str) -> Column:
    """13 letters, digits, ``-`` and ``_`` for an id of any length.

    They carry 78 bits: among a billion ids, the chance that any two share a pseudonym is below one in
    500,000. Query plans hold a key derived from the secret, so keep event logs as safe as the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _DIGEST_BLOCK else key).ljust(_DIGEST_BLOCK, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.unhex(F.sha2(F.concat(F.unhex(F.lit(bytes(b ^ pad for b in key).hex())), message), 256))

    code = F.base64(digest(0x5C, digest(0x36, meter_id.cast("binary"))))
    return F.translate(F.substring(code, 1, X.ID_WIDTH), "+/", "-_")


def _from(line: Column, start: Column) -> Column:
    return F.substring(line, start, F.length(line))


def hidden_line(feed: str, secret: str) -> Column:
    """The text of a classified, valid line with pseudonyms. A registry line also loses the meter's
    position, and a legacy line everything between the id and the value."""
    line, own = F.col("line"), pseudonym(F.col("meter_id"), secret)
    if feed == "routes":
        return F.array_join(F.transform(X.split_fields(line, ";"), lambda node: pseudonym(node, secret)), ";")
    if feed == "legacy":
        return F.concat(own, _from(line, F.instr(line, "(")))
    if feed == "registry":
        line = F.concat(F.substring_index(line, ";", 5), F.when(F.col("n_fields") == 7, ";;").otherwise(""))
    return F.concat(own, _from(line, F.instr(line, ";")))


def pseudonymised_table(spark: SparkSession, root: str, table: str, secret: str) -> DataFrame:
    """The valid lines of one landing table, each once, with pseudonyms."""
    feed = TABLES[table]
    raw, parts = landing.read_landing(spark, root, table), landing.parts_of(spark, root, table)
    lines = landing.select_feed(raw, feed, FEED_LAYOUTS[feed], with_file_time=True, parts=parts)
    return parse.valid(parse.classify(lines, feed)).withColumn("line", hidden_line(feed, secret)).select(COLUMNS)


def pseudonymised_feeds(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """All valid lines of all landing tables with pseudonyms for meter ids, tagged by ``table_name``.

    Invalid lines are left out, since an id may stand anywhere in them. Without a ``secret``, a random
    one is used that ends with the process, and with it any way to match later copies."""
    tables = [
        pseudonymised_table(spark, root, table, secret or _ONE_OFF).select(F.lit(table).alias("table_name"), *COLUMNS) for table in TABLES
    ]
    return reduce(DataFrame.unionByName, tables)


def write_pseudonymised_tables(spark: SparkSession, root: str, out_root: str, secret: str) -> dict[str, str]:
    """Writes the copy as landing tables, which every job reads like the originals; returns the paths."""
    paths = {table: landing.table_path(out_root, table) for table in TABLES}
    for table, path in paths.items():
        pseudonymised_table(spark, root, table, secret).write.mode("errorifexists").parquet(path)
    return paths
