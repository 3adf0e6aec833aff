"""String expressions with Python's text semantics.

Spark's ``trim`` removes only ASCII spaces; model output and hand-edited CSV
files carry tabs, line breaks and the ideographic space U+3000, so these
helpers use regular expressions over Unicode white space instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, plus the separators U+001C..U+001F that
# Python's str.strip also removes.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Line breaks of a server-sent-event stream: CR LF, CR or LF only, so Unicode
# separators inside JSON payloads stay in their line.
STREAM_LINE_BREAK = r"\r\n|\r|\n"

# Python's str.splitlines boundaries: \R covers CR LF, LF, VT, FF, CR, NEL,
# U+2028 and U+2029; Python adds the separators U+001C..U+001E.
UNICODE_LINE_BREAK = r"\R|[\x1c-\x1e]"

# Field values that pandas' CSV reader turns into missing values; stored
# labels equal to one of these (before stripping) read as the class None.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

NONE_LABEL = "None"

# An opening code fence (three backticks, a language tag, an optional LF)
# and a closing one at the very end (an optional LF, three backticks).
FENCE_OPEN = r"^```[a-zA-Z]*\n?"
FENCE_CLOSE = r"\n?```\z"


def ustrip(c: Column) -> Column:
    """Strip Unicode white space at both ends, like Python's ``str.strip``."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.length(ustrip(c)) == 0)


def normalize_label(c: Column) -> Column:
    """Missing-value tokens (matched before stripping) become ``None``; others are stripped."""
    return F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit(NONE_LABEL)).otherwise(ustrip(c))


def label_or_none(c: Column) -> Column:
    """Stripped label; null or blank becomes ``None``."""
    s = ustrip(c)
    return F.when(s.isNull() | (F.length(s) == 0), F.lit(NONE_LABEL)).otherwise(s)


def strip_code_fence(c: Column) -> Column:
    """Strip, then remove a surrounding code fence if the text starts with one, then strip again."""
    s = ustrip(c)
    unfenced = ustrip(F.regexp_replace(F.regexp_replace(s, FENCE_OPEN, ""), FENCE_CLOSE, ""))
    return F.when(s.startswith("```"), unfenced).otherwise(s)


def lf_only(c: Column) -> Column:
    """CR LF and CR become LF; only texts that hold a CR are rewritten."""
    return F.when(c.contains("\r"), F.regexp_replace(c, r"\r\n?", "\n")).otherwise(c)


def stream_lines(c: Column) -> Column:
    """Lines of an event stream, split at CR LF, CR or LF (one-character split after normalising)."""
    return F.split(lf_only(c), "\n")


def prefixed_lines(c: Column, prefix: str) -> Column:
    """Rest of every stream line that starts with ``prefix``, in order.

    One regular-expression pass over the text in UNIX-lines mode (only LF
    ends a line, so Unicode separators stay inside lines), without building
    an array of all lines first.
    """
    return F.regexp_extract_all(lf_only(c), F.lit(f"(?md)^\\Q{prefix}\\E(.*)$"), 1)


def unicode_lines(c: Column) -> Column:
    return F.split(c, UNICODE_LINE_BREAK)


def code_points(c: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(c)


# Request-text length bands in code points; longer texts fall in "201+".
LENGTH_BANDS = (("1-20", 1, 20), ("21-50", 21, 50), ("51-100", 51, 100), ("101-200", 101, 200))


def length_band(text: Column) -> Column:
    """The band of a text's length in code points: 1-20, 21-50, 51-100, 101-200 or 201+."""
    n = code_points(text)
    expr = None
    for name, _low, high in LENGTH_BANDS:
        expr = F.when(n <= high, F.lit(name)) if expr is None else expr.when(n <= high, F.lit(name))
    return expr.otherwise(F.lit("201+"))


# The same rules as SQL text for DuckDB (RE2 syntax), used by reference queries
# in tests: RE2's \s is ASCII-only, so the Unicode white-space set is spelled out.
SQL_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_normalize_label(expr: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {expr} IS NULL OR {expr} IN ({tokens}) THEN 'None' ELSE {sql_strip(expr)} END"
