"""Cleaning operators: deduplication and typing of the offer fields.

Every operator takes and returns a DataFrame.  A step whose input column is
absent returns its input unchanged, so steps can run on partial tables.
The typing steps are single projections of native expressions; only
deduplication and vocabulary discovery shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions import fields as FX
from offerlens.functions.text import is_blank, tokens
from offerlens.functions.keys import content_key
from offerlens.schemas import OFFER_FIELDS

ORDER_COLUMN = "offer_seq"

# Columns of the feed that describe a line, not an offer: never compared.
LINE_COLUMNS = ("offer_seq", "crawled_at")


def _dtype(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def has_column(df: DataFrame, name: str) -> bool:
    return name in df.columns


# ---------------------------------------------------------------------------
# Generic column derivation
# ---------------------------------------------------------------------------


def derive_columns(
    df: DataFrame,
    column: str,
    transform: Callable[[Column], Column | Sequence[Column] | Mapping[str, Column]],
    new_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a caller's ``Column -> Column`` transform to ``column``.

    Without ``new_columns`` the result replaces the column in place.  With
    ``new_columns`` the transform returns one expression per new column (a
    sequence in the same order, or a mapping by name) and the source column is
    kept.  An absent column leaves the table unchanged.  All new columns are
    added in one projection.
    """
    if not has_column(df, column):
        return df
    out = transform(F.col(column))
    if new_columns is None:
        if isinstance(out, Column):
            return df.withColumn(column, out)
        raise TypeError("an in-place transform must return a single Column")
    if isinstance(out, Column):
        out = [out]
    if isinstance(out, Mapping):
        mapping = {name: out[name] for name in new_columns}
    else:
        out = list(out)
        if len(out) != len(new_columns):
            raise ValueError(f"transform gave {len(out)} columns for {len(new_columns)} names")
        mapping = dict(zip(new_columns, out))
    return df.withColumns(mapping)


# ---------------------------------------------------------------------------
# Deduplication
# ---------------------------------------------------------------------------


def _compared_columns(df: DataFrame, order_col: str) -> list[str]:
    present = [c for c in OFFER_FIELDS if c in df.columns]
    if present:
        return present
    return [c for c in df.columns if c != order_col and c not in LINE_COLUMNS]


def _stored_place(df: DataFrame) -> Column | None:
    """A hash of the file and row number of each line, or None if ``df`` isn't read from Parquet files."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        df.select(place)
    except AnalysisException:
        return None
    return place


def _first_lines(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The line with the smallest order value for each distinct content of ``keys``.

    Content is compared by its hash, so the grouping moves narrow columns and combines copies before the
    shuffle.  The surviving lines are then fetched whole with a hash join, so no texts are sorted.  An order
    value stands for one line; of stored copies that share it, the place in the files decides.  Lines
    that aren't read from files have no such place, so there copies are dropped after the join.
    """
    place = _stored_place(df)
    placed = df.withColumn("_place", F.lit(0) if place is None else place)
    first = F.min(F.struct(F.col(order_col).alias("first"), F.col("_place").alias("place"))).alias("kept")
    kept = placed.groupBy(content_key(df, keys).alias("content")).agg(first).select("kept.*").hint("shuffle_hash")
    found = placed.join(kept, placed[order_col].eqNullSafe(kept["first"]) & (placed["_place"] == kept["place"]), "left_semi").drop("_place")
    return found.dropDuplicates([order_col]) if place is None else found


def dedupe_exact(df: DataFrame, order_col: str = ORDER_COLUMN) -> DataFrame:
    """Remove lines equal on every offer field, keeping the first in export order.

    NULL equals NULL; case, white space and list order count.  With an order
    column the survivor is the group's line with the smallest order value;
    without one it is a plain ``distinct``.
    """
    keys = _compared_columns(df, order_col)
    if order_col not in df.columns:
        return df.select(*keys).distinct()
    return _first_lines(df, keys, order_col)


def dedupe_ignoring(
    df: DataFrame, ignore_columns: Iterable[str], order_col: str = ORDER_COLUMN
) -> DataFrame:
    """Remove lines equal to an earlier line outside ``ignore_columns``.

    The survivor of each group is the line with the smallest order value, all
    of its columns copied from it.  Unknown names in the ignore list are
    skipped; ignoring every compared column returns the input unchanged.
    Without an order column the survivor is the line with the smallest
    ignored values, so the result stays deterministic.
    """
    compared = _compared_columns(df, order_col)
    ignored = [c for c in dict.fromkeys(ignore_columns) if c in compared]
    keys = [c for c in compared if c not in ignored]
    if not keys:
        return df
    if not ignored:
        return dedupe_exact(df, order_col)
    if order_col in df.columns:
        return _first_lines(df, keys, order_col)
    carry = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in carry])).alias("_first")
    grouped = df.groupBy(*keys).agg(first)
    out = grouped.select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in carry])
    return out.select(*[c for c in df.columns])


def distinct_lines(df: DataFrame, columns: Sequence[str], order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per distinct export line (copies share ``offer_seq``), projected first."""
    cols = [order_col] + [c for c in columns if c != order_col]
    return df.select(*cols).dropDuplicates([order_col])


# ---------------------------------------------------------------------------
# Typing steps
# ---------------------------------------------------------------------------


def pay_ranges(df: DataFrame) -> DataFrame:
    """Add numeric ``salary_min/max`` and ``daily_rate_min/max`` from the pay texts.

    Each pay column is handled on its own; an absent one adds nothing.
    """
    for source in ("salary", "daily_rate"):
        df = derive_columns(
            df, source, FX.pay_bounds, new_columns=[f"{source}_min", f"{source}_max"]
        )
    return df


def publication_dates(df: DataFrame) -> DataFrame:
    """Replace ``publication_date`` by a date and add ``update_date``.

    A column that is already a date is left alone, so running twice is safe.
    """
    if not has_column(df, "publication_date") or isinstance(
        _dtype(df, "publication_date"), T.DateType
    ):
        return df
    pub, upd = FX.publication_dates(F.col("publication_date"))
    return df.withColumns({"publication_date": pub, "update_date": upd})


def start_dates(df: DataFrame, asap_phrases=FX.ASAP_PHRASES) -> DataFrame:
    """Replace ``start_date`` by a date and add the three-valued ``start_date_asap``."""
    if not has_column(df, "start_date") or isinstance(_dtype(df, "start_date"), T.DateType):
        return df
    start, asap = FX.start_date(F.col("start_date"), asap_phrases)
    return df.withColumns({"start_date": start, "start_date_asap": asap})


def duration_days(df: DataFrame, unit_days=None) -> DataFrame:
    """Add ``duration_days`` from the French or English ``duration`` text."""
    return derive_columns(
        df, "duration", lambda c: FX.duration_days(c, unit_days), new_columns=["duration_days"]
    )


def company_profile(df: DataFrame) -> DataFrame:
    """Add ``company_location``, ``company_size`` and ``company_type`` from the profile parts."""
    dtype = _dtype(df, "company_description")
    return derive_columns(
        df,
        "company_description",
        lambda c: FX.company_profile(c, dtype),
        new_columns=["company_location", "company_size", "company_type"],
    )


# ---------------------------------------------------------------------------
# Contract flags
# ---------------------------------------------------------------------------

def contract_tokens(df: DataFrame, column: str = "contract_types") -> Column:
    return tokens(F.col(column), _dtype(df, column))


def contract_vocabulary(df: DataFrame, column: str = "contract_types") -> DataFrame:
    """One row with ``types``, the sorted set of contract tokens in the table (case-sensitive)."""
    values = df.select(F.explode(contract_tokens(df, column)).alias("t")).distinct()
    return values.agg(F.array_sort(F.collect_list("t")).alias("types"))


def flag_column_names(vocabulary: Sequence[str], taken: Iterable[str]) -> list[str]:
    """``contract_<value>`` names that never collide, even case-insensitively.

    Spark resolves names case-insensitively by default, so ``contract_CDI`` and
    ``contract_cdi`` would clash; later ones get ``_2``, ``_3``... in sorted
    order.  Existing columns such as ``contract_types`` are never reused.
    """
    used = {t.lower() for t in taken}
    names = []
    for value in vocabulary:
        base = f"contract_{value}"
        name, n = base, 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def contract_flags(
    df: DataFrame, vocabulary: Sequence[str] | None = None, column: str = "contract_types"
) -> DataFrame:
    """Flag which contract types each row offers; a row without tokens gets all false.

    With a ``vocabulary`` there is one boolean column per type.  Without one,
    the map column ``contract_flags`` has an entry for every type in the
    table, however many there are.
    """
    if not has_column(df, column):
        return df
    toks = F.coalesce(contract_tokens(df, column), F.array().cast("array<string>"))
    if vocabulary is not None:
        vocab = sorted(set(vocabulary))
        names = flag_column_names(vocab, df.columns)
        return df.select("*", *[F.array_contains(toks, F.lit(v)).alias(n) for v, n in zip(vocab, names)])
    flags = F.map_from_arrays("types", F.transform("types", lambda t: F.array_contains(toks, t)))
    return df.crossJoin(contract_vocabulary(df, column)).select(*[df[c] for c in df.columns], flags.alias("contract_flags"))


def contract_flags_long(df: DataFrame, key: str = ORDER_COLUMN, column: str = "contract_types") -> DataFrame:
    """Long form of the flags: ``(key, contract_type, flag)`` for every type in the table."""
    return contract_flags(df, column=column).select(key, F.explode("contract_flags").alias("contract_type", "flag"))


# ---------------------------------------------------------------------------
# Whole cleaning job and quarantine
# ---------------------------------------------------------------------------


def clean_offers(df: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Exact deduplication, then pay, publication, start, duration, company and contract steps.

    See ``contract_flags`` for the form of the flags with and without a ``vocabulary``.
    """
    return (
        dedupe_exact(df)
        .transform(pay_ranges)
        .transform(publication_dates)
        .transform(start_dates)
        .transform(duration_days)
        .transform(company_profile)
        .transform(lambda d: contract_flags(d, vocabulary))
    )


def unparsed_fields(df: DataFrame) -> Column:
    """Names of the non-blank pay, date and duration texts that did not type.

    Expects the raw text columns; the typed values are computed alongside.
    """
    checks = []
    for source in ("salary", "daily_rate"):
        if has_column(df, source):
            low, high = FX.pay_bounds(F.col(source))
            # A range of two numbers must give both bounds.
            half_read = F.col(source).rlike(r"[0-9][^0-9\-]*-[^0-9\-]*[0-9]") & (low.isNull() | high.isNull())
            checks.append((source, ~is_blank(source) & ((low.isNull() & high.isNull()) | half_read)))
    if has_column(df, "publication_date"):
        pub, upd = FX.publication_dates(F.col("publication_date"))
        has_update = F.col("publication_date").contains(" - Mise à jour le ")
        checks.append(
            ("publication_date", ~is_blank("publication_date") & (pub.isNull() | (has_update & upd.isNull())))
        )
    if has_column(df, "start_date"):
        start, asap = FX.start_date(F.col("start_date"))
        checks.append(("start_date", ~is_blank("start_date") & start.isNull() & asap.isNull()))
    if has_column(df, "duration"):
        checks.append(("duration", ~is_blank("duration") & FX.duration_days(F.col("duration")).isNull()))
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with ``failed_fields``) in one pass over ``df``.

    A line is quarantined when any non-blank pay, date or duration text
    cannot be typed.  Both outputs derive from the same tagged projection.
    """
    tagged = df.withColumn("failed_fields", unparsed_fields(df))
    bad = F.size("failed_fields") > 0
    return tagged.where(~bad).drop("failed_fields"), tagged.where(bad)
