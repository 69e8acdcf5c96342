"""CSV export and import of offer tables.

Offers are exported as UTF-8 CSV with a header, lists joined with ``,`` and
fields quoted with ``"`` when they hold a separator, quote or line break
(inner quotes doubled).  The reader takes such a folder or file back as text
columns.  Quoted fields may span lines, so a single file is not split; a
folder of many files is read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, besides the empty field.
MISSING_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Separators tried when none is given, in order of preference on a tie.
CANDIDATE_SEPARATORS = (",", ";", "\t", "|")

# Encoding names accepted by the CSV reader for common aliases.
ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8"}


def _csv_options(sep: str, encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "encoding": encoding,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "inferSchema": "false",
        "mode": "PERMISSIVE",
        "enforceSchema": "false",
    }


def detect_separator(header_line: str, candidates: Sequence[str] = CANDIDATE_SEPARATORS) -> str:
    """The candidate that occurs most often in the header line (``,`` if none occurs)."""
    best, best_count = ",", 0
    for c in candidates:
        n = header_line.count(c)
        if n > best_count:
            best, best_count = c, n
    return best


def _first_line(spark: SparkSession, path: str, encoding: str) -> str | None:
    try:
        first = spark.read.option("encoding", encoding).text(path).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise ValueError(f"no offer file at {path}") from exc
        raise
    return first[0][0] if first else None


def read_offers_csv(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    encoding: str = "UTF-8",
    columns: Sequence[str] | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read offer CSV file(s) with a header into text columns.

    Empty fields and the ``missing_markers`` (by default ``MISSING_MARKERS``) become NULL; every
    other text is kept exactly, including white space and line breaks inside
    quotes.  The separator is detected from the header line when not given.
    A missing or zero-byte input raises ``ValueError``; a header-only file
    gives zero rows.  All files must have the same header; reading one with
    other columns, or with the same in another order, fails.  ``columns`` selects columns by header name.
    """
    enc = ENCODING_ALIASES.get(encoding.lower(), encoding)
    header = _first_line(spark, path, enc)
    if header is None:
        raise ValueError(f"offer file at {path} is empty")
    sep = separator or detect_separator(header)
    df = spark.read.options(**_csv_options(sep, enc)).csv(path)
    if not df.columns:
        raise ValueError(f"offer file at {path} has no header")
    names = list(columns) if columns is not None else df.columns
    missing = list(missing_markers) + [""]
    return df.select(
        *[
            (F.when(~F.col(f"`{c}`").isin(missing), F.col(f"`{c}`")) if c in df.columns else F.lit(None))
            .cast("string")
            .alias(c)
            for c in names
        ]
    )


def column_types(texts: DataFrame) -> DataFrame:
    """The type that fits all values of each text column: ``column_name, type, rows, missing``.

    The types are boolean (true or false in any case), bigint (whole numbers
    within 64 bits), double (decimal numbers) and string, the first that fits.
    A column without values is string.  All columns are judged in one pass.
    """
    fits = {
        "boolean": lambda c: F.lower(c).isin("true", "false"),
        "bigint": lambda c: c.rlike(r"^[+-]?[0-9]+$(?!\n)") & c.try_cast("bigint").isNotNull(),
        "double": lambda c: c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$(?!\n)"),
    }
    sums = [F.count("*").alias("rows")]
    for i, name in enumerate(texts.columns):
        column = F.col(f"`{name}`")
        sums += [F.count(column).alias(f"n{i}"), *[F.bool_and(fit(column)).alias(f"{t}{i}") for t, fit in fits.items()]]
    columns = []
    for i, name in enumerate(texts.columns):
        first = F.coalesce(*[F.when(F.col(f"{t}{i}"), t) for t in fits], F.lit("string"))
        missing = F.col("rows") - F.col(f"n{i}")
        columns.append(F.struct(F.lit(name).alias("column_name"), first.alias("type"), "rows", missing.alias("missing")))
    return texts.agg(*sums).select(F.inline(F.array(*columns)))


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """The table with each text column cast to the type that fits all its values."""
    types = {r["column_name"]: r["type"] for r in column_types(texts).collect()}
    return texts.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in texts.columns])


def as_text_columns(df: DataFrame) -> DataFrame:
    """Lists joined with ``,`` and every other column cast to text, for CSV export."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            # Formatting would pass through the session's time zone and shift times that it skips.
            text = F.col(f.name).cast("string")
            fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
            cols.append(F.concat(F.substring(text, 1, 19), F.lit("."), fraction).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_offers_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write offers as a folder of UTF-8 CSV files with one header line per file."""
    options = _csv_options(",", "UTF-8")
    for k in ("multiLine", "inferSchema", "mode"):
        options.pop(k)
    as_text_columns(df).write.mode(mode).options(**options).csv(path)
