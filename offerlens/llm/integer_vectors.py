"""Embeddings as vectors of whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import store_for_run


def integer_vectors(table: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str, headroom: int) -> tuple[DataFrame, int]:
    """The rows with a usable vector as ``id``, ``label`` and ``vector``, and the vectors' length.

    Each component x becomes floor(scale * x), computed in double precision.
    Null and empty vectors, those with a null or non-finite component and those
    of another length than most are left out.  With none left the length is 0.
    Components so large that ``headroom`` times a dot product might not fit in 64 bits are an error.
    """
    x = F.transform(vector_col, lambda v: v.cast("double"))
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), x.alias("x"))
    rows = rows.where(~bad & (F.size("x") > 0))
    whole = F.transform("x", lambda v: F.floor(v * scale))
    rows = store_for_run(rows.select("id", "label", whole.alias("vector")), "integer-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")
    )
    most = lengths.orderBy(F.desc("rows"), "length").first()
    if most is None:
        return rows, 0
    if most["largest"] ** 2 * most["length"] * headroom >= 1 << 63:
        raise ValueError(f"components up to {most['largest']} after scaling are too large for exact products")
    return rows.where(F.size("vector") == most["length"]), most["length"]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
