"""Column expressions that split feed lines and decide whether they are valid.

All functions return Spark ``Column`` objects built from built-in functions, so parsing
runs inside the JVM under whole-stage code generation; no row ever enters Python.

Rules shared by every feed:

* fields are never trimmed, and a split keeps empty fields (a trailing separator adds an
  empty last field, a blank line is one empty field);
* a NULL line is invalid;
* a line whose field count or widths are wrong is a ``bad_shape`` reject; a line whose
  shape is right but whose number does not parse is a ``bad_number`` reject.

Patterns are anchored with ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a trailing carriage return, which would accept a line the width rules reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Width of a meter or repeater id, in characters.
ID_WIDTH = 13

# Devices that were never programmed share this id.
FACTORY_DEFAULT_ID = "ORB0000000000"

# A route is one or more 13-character ids separated by ';' (no other characters).
ROUTE_PATTERN = r"^[^;]{13}(;[^;]{13})*\z"
# Current-format reading time, yyyyMMddHHmm.
READ_TIME_PATTERN = r"^[0-9]{12}\z"

# Scores below this value share the lowest band.
LOWEST_BAND = 85


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Splits on a literal one-character separator and keeps empty fields.

    ``split`` takes a regular expression, so a metacharacter is escaped (a bare ``(`` would
    not compile). A plain character or a backslash-escaped one also takes the JVM's fast
    path that splits without running the regex engine.
    """
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(_col(line), pattern, -1)


def field(line: Column | str, n: int, sep: str = ";") -> Column:
    """The n-th (1-based) field of a line, without splitting the whole line."""
    c = _col(line)
    return F.substring_index(F.substring_index(c, sep, n), sep, -1)


def count_fields(line: Column | str, sep: str = ";") -> Column:
    """Number of fields (separators + 1); NULL for a NULL line."""
    c = _col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1).cast("int")


# Registry: 5 or 7 fields, that is 4 or 6 separators.
REGISTRY_PATTERN = r"^[^;]*(;[^;]*){4}((;[^;]*){2})?\z"
# Current reading: 4 fields, a 13-character id and a 3-character last field ...
CURRENT_SHAPE_PATTERN = r"^[^;]{13};[^;]*;[^;]*;[^;]{3}\z"
# ... whose last field is an integer with optional spaces and sign.
CURRENT_NUMBER_PATTERN = r";[ ]*[+-]?[0-9]+[ ]*\z"
# Legacy reading: exactly one '(' followed by 7 or 8 characters ...
LEGACY_SHAPE_PATTERN = r"^[^(]*[(][^(]{7,8}\z"
# ... of which all but the last two form a plain decimal.
LEGACY_NUMBER_PATTERN = r"[(] *[+-]?[0-9]*[.]?[0-9]* *[^(]{2}\z"


def registry_reason(line: Column | str) -> Column:
    """NULL for a valid registry record (5 or 7 ';'-fields), else ``bad_shape``."""
    ok = F.coalesce(_col(line).rlike(REGISTRY_PATTERN), F.lit(False))
    return F.when(~ok, F.lit(BAD_SHAPE))


def route_reason(line: Column | str) -> Column:
    """NULL for a valid route (every ';'-separated field has 13 characters)."""
    c = _col(line)
    ok = F.coalesce(c.rlike(ROUTE_PATTERN), F.lit(False))
    return F.when(~ok, F.lit(BAD_SHAPE))


def route_width_fields(line: Column | str) -> Column:
    """Number of fields of a valid route, from its length alone (13 characters per id plus
    one separator between ids), so aggregates that need only the count skip the split."""
    return ((F.length(_col(line)) + 1) / (ID_WIDTH + 1)).cast("int")


def current_score(line: Column | str) -> Column:
    """The last field as an integer; NULL when it is not one."""
    return F.substring_index(_col(line), ";", -1).try_cast("int")


def current_reason(line: Column | str) -> Column:
    """NULL for a valid current-format reading.

    Shape: 4 fields, a 13-character id and a 3-character score. Number: the score is an
    integer with optional spaces and sign, so ' 86' and '-05' pass while '9.5' and 'N/A'
    are ``bad_number``. Each check is one pass of an anchored pattern over the line.
    """
    c = _col(line)
    shape_ok = F.coalesce(c.rlike(CURRENT_SHAPE_PATTERN), F.lit(False))
    number_ok = F.coalesce(c.rlike(CURRENT_NUMBER_PATTERN), F.lit(False)) & current_score(
        c
    ).isNotNull()
    return F.when(~shape_ok, F.lit(BAD_SHAPE)).when(~number_ok, F.lit(BAD_NUMBER))


def current_read_at(line: Column | str) -> Column:
    """The second field read as a UTC yyyyMMddHHmm time; NULL unless it is 12 digits that
    form a real time. The explicit 'Z' makes the result independent of the session zone."""
    t = field(line, 2)
    return F.when(
        t.rlike(READ_TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyyMMddHHmmX")),
    )


def legacy_number_text(line: Column | str) -> Column:
    """The text after the '(' of a legacy line without its last two characters (the '%)')."""
    tail = F.substring_index(_col(line), "(", -1)
    return F.substring(tail, F.lit(1), F.length(tail) - 2)


def legacy_value(line: Column | str) -> Column:
    """The legacy reading as a double; NULL when the text is not a plain decimal."""
    return F.when(
        _col(line).rlike(LEGACY_NUMBER_PATTERN), legacy_number_text(line).try_cast("double")
    )


def legacy_reason(line: Column | str) -> Column:
    """NULL for a valid legacy reading.

    Shape: splitting on '(' gives 2 parts and the second has 7 or 8 characters. Number:
    the second part minus its last two characters is a plain decimal, so '95,70' and
    '1.0e2' are ``bad_number``.
    """
    c = _col(line)
    shape_ok = F.coalesce(c.rlike(LEGACY_SHAPE_PATTERN), F.lit(False))
    number_ok = F.coalesce(legacy_value(c).isNotNull(), F.lit(False))
    return F.when(~shape_ok, F.lit(BAD_SHAPE)).when(~number_ok, F.lit(BAD_NUMBER))


def legacy_meter_id(line: Column | str) -> Column:
    """First 13 characters of the text before the '(' (fewer when it is shorter)."""
    return F.substring(F.substring_index(_col(line), "(", 1), 1, ID_WIDTH)


def truncated_score(value: Column | str) -> Column:
    """A legacy value truncated toward zero: 95.7 gives 95 and -0.5 gives 0."""
    return _col(value).try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def band(score: Column | str) -> Column:
    """Score band: 85 for every score below 86, otherwise the score itself (no ceiling)."""
    s = _col(score)
    return F.when(s < LOWEST_BAND + 1, F.lit(LOWEST_BAND)).otherwise(s)
