"""Column expressions shared by the operators.

The assistant's records were produced by Python code, so string handling
follows Python's rules: ``str.strip`` removes every Unicode white-space
character (Spark's ``trim`` removes only spaces), and JSON validity means
"parses as a JSON object".  All of these stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: Unicode White_Space plus the
# information separators U+001C..U+001F.
PY_SPACE = r"[\s\x{1c}-\x{1f}]"
# The same set as a string (no white-space character lies above U+3000), for trim().
PY_WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def py_strip(col: str | Column) -> Column:
    """Python ``str.strip()``: remove Unicode white space at both ends (a character-set trim, no regex)."""
    return F.trim(_c(col), F.lit(PY_WHITESPACE))


def py_lstrip(col: str | Column) -> Column:
    """Python ``str.lstrip()``."""
    return F.ltrim(_c(col), F.lit(PY_WHITESPACE))


def crlf_to_lf(col: str | Column) -> Column:
    """Turn CRLF and lone CR into LF, as Python's text mode does when reading."""
    return F.regexp_replace(_c(col), r"\r\n?", "\n")


def allow_repeated_keys() -> None:
    """Let the active session's VARIANT parser accept objects with repeated keys, as Python's ``json`` does."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(col: str | Column) -> Column:
    """The text parsed as a VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(_c(col))


def is_json_object(col: str | Column) -> Column:
    """True when the whole text is one JSON object, false otherwise, null for null text.

    Spark's parsers accept text after the first value.  So the text must be the
    only element of an array and also the only member of an object: a stray
    bracket or a further member can close one of them, not both.  Repeated keys
    are valid; the last one counts.
    """
    c = _c(col)
    allow_repeated_keys()
    head = F.regexp_replace(c, r"^[ \t\n\r]+", "")
    element = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    member = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    ok = head.startswith("{") & element & member
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(ok, F.lit(False)))


def json_string_field(col: str | Column, field: str) -> Column:
    """The top-level ``field`` of a JSON-object text when it holds a string, else null."""
    c = _c(col)
    value = F.from_json(c, f"struct<`{field}`: variant>")[field]
    is_str = F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
    return F.when(is_json_object(c) & is_str, F.try_variant_get(value, "$", "string"))


def nonempty_array(col: str | Column) -> Column:
    """True when the array column is non-null and has at least one element."""
    return F.coalesce(F.size(_c(col)) > 0, F.lit(False))


def utc_hour(col: str | Column) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Milliseconds from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return (diff / F.lit(1000)).cast("long")
