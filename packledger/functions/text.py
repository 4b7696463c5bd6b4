"""Text expressions that follow the browser's and the server's JavaScript string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters JavaScript's String.prototype.trim removes: ASCII white space, no-break
#: space, byte-order mark, the Unicode space separators and the line/paragraph separators.
JS_WHITESPACE = (
    r"\t\n\x0B\f\r \x{00A0}\x{FEFF}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)

_TRIM = rf"^[{JS_WHITESPACE}]+|[{JS_WHITESPACE}]+$"

#: UUID text as the request schemas accept it: 8-4-4-4-12 hex digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def js_trim(col: Column) -> Column:
    """Trim white space at both ends as JavaScript does (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(col, _TRIM, "")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript counts it."""
    astral = F.length(F.regexp_replace(col, r"[^\x{10000}-\x{10FFFF}]", ""))
    return F.length(col) + astral


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` are plain characters."""
    return F.contains(F.lower(haystack), F.lower(needle))


def uid_from(*parts: Column) -> Column:
    """A stable lower-case UUID-shaped id derived from the given values.

    Ids of rows created by the request jobs are derived, not random, so a rerun
    or a retried micro-batch creates the same rows.
    """
    h = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
