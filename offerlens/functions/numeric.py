"""Numeric helpers: rounding and guarded text-to-number casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from offerlens.functions.text import col_of, strip_ws

# A plain decimal number as text: optional sign, digits with an optional
# fraction or a bare fraction, optional exponent.  A bare ``try_cast`` would
# also accept ``NaN``, ``inf`` or ``12d``.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as NumPy's ``round`` does.

    ``rint(x * 10^d) / 10^d`` agrees with NumPy on tie-heavy ratios where
    Spark's ``round`` and ``bround`` do not.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def numeric_value(c: Column | str, data_type=None) -> Column:
    """Read a column as a double for statistics.

    Numbers pass through.  Text is stripped and accepted only when it is a
    plain decimal number; blank or other text is NULL.  NaN counts as missing.
    """
    c = col_of(c)
    if isinstance(data_type, NumericType):
        v = c.cast("double")
    elif data_type is None or isinstance(data_type, StringType):
        s = strip_ws(c.cast("string"))
        v = F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))
    else:
        v = F.lit(None).cast("double")
    return F.when(~F.isnan(v), v)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(c).cast("timestamp_ntz"))


def utc_instant(c: Column | str) -> Column:
    """A zone-less UTC wall-clock timestamp as an instant (``TIMESTAMP``), e.g. for watermarks."""
    return F.timestamp_micros(epoch_micros(c))


def zoneless(c: Column | str) -> Column:
    """An instant as a UTC wall-clock timestamp without zone, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), epoch)
