"""Text expressions shared by every offer operator.

All helpers build native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Unicode white space as Python's ``str.isspace`` sees it: the ASCII controls
# TAB..CR, the four information separators, NEL, and every separator of the
# Unicode categories Zs, Zl and Zp (which includes U+00A0, U+202F and U+3000).
# Spark's ``trim`` only removes U+0020 and Java's ``\s`` misses U+00A0, so the
# class is spelled out.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# The same class in RE2 syntax, for DuckDB reference SQL.
WS_RE2 = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

NBSP = "\u00a0"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(col_of(c), rf"^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after stripping."""
    c = col_of(c)
    return c.isNull() | c.rlike(rf"^{WS}*$")


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or NULL when the text is blank."""
    s = strip_ws(c)
    return F.when(s != "", s)


def normalize_text(c: Column | str) -> Column:
    """Turn U+00A0 into a space and strip both ends; NULL becomes ''."""
    return F.coalesce(strip_ws(F.translate(col_of(c), NBSP, " ")), F.lit(""))


def as_comma_text(c: Column | str, data_type=None) -> Column:
    """Join an array with ',' the way the CSV export does; strings pass through.

    ``data_type`` is the column's Spark type when known; arrays are joined and
    anything else is used as text.
    """
    c = col_of(c)
    if isinstance(data_type, ArrayType):
        return F.array_join(c, ",")
    return c


def tokens(c: Column | str, data_type=None) -> Column:
    """Comma tokens of a list or comma-separated text.

    The list is joined with ',', split on ',', every part is stripped of
    Unicode white space and empty parts are dropped.  A list element such as
    ``"Paris, France"`` therefore yields two tokens, exactly as a CSV round
    trip would.  NULL gives an empty array.  A regex split keeps the work in
    generated code (no lambda function).
    """
    text = strip_ws(as_comma_text(c, data_type))
    parts = F.split(text, rf"{WS}*,{WS}*", -1)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def clean_list(c: Column | str) -> Column:
    """Strip each element of a list and drop NULL and empty elements.

    Order, case and repeats are kept; a NULL list becomes an empty list.
    """
    stripped = F.transform(col_of(c), lambda x: strip_ws(x))
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def fold_key(c: Column | str) -> Column:
    """Case-folded key: stripped of Unicode white space and lower-cased; blank is NULL."""
    return F.lower(blank_to_null(c))


def collapse_spaces(c: Column | str) -> Column:
    """Runs of white space become one space, and the ends are stripped; blank gives NULL."""
    return blank_to_null(F.regexp_replace(col_of(c), rf"{WS}+", " "))


def collapse_key(c: Column | str) -> Column:
    """The text of ``collapse_spaces``, lower-cased."""
    return F.lower(collapse_spaces(c))
