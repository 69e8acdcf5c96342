"""Content keys for exact deduplication without shuffling whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.schemas import OFFER_FIELDS


def content_key(df: DataFrame, fields: Sequence[str] = OFFER_FIELDS) -> Column:
    """A 128-bit key of the given fields of ``df``, as 32 hex digits.

    It joins two 64-bit hashes that start from different seeds.  Hashing
    skips NULLs, so where they stand is hashed as well: rows get the same key
    exactly when the fields are equal, NULL and '' apart and list order
    included (up to a 2^-128 chance of collision).  Deduplicating on the key
    moves 32 characters through the shuffle instead of rows of tens of KB.
    """
    parts = []
    for name in fields:
        column = F.col(f"`{name}`")
        parts += [column.isNull(), column]
        if isinstance(df.schema[name].dataType, T.ArrayType):
            parts.append(F.transform(column, lambda x: x.isNull()))
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in (1, 2)])
