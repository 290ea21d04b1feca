"""Attaching a smaller table to the texts without moving them, while its size allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 24_000_000


def beside_texts(small: DataFrame, *wide: str, max_bytes: int = BROADCAST_BYTES, otherwise: str = "shuffle_hash") -> DataFrame:
    """``small`` marked for a join with texts: broadcast if it is measured to fit, or else the join ``otherwise``.

    ``small`` should be cheap to read twice, such as a written table. ``wide`` names its binary
    columns, whose bytes are added up; every row counts for 64 bytes besides.
    """
    size = F.lit(64)
    for c in wide:
        size = size + F.coalesce(F.octet_length(c), F.lit(0))
    total = small.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(small) if total <= max_bytes else small.hint(otherwise)


def without_rows(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``gone``, a written table.

    Columns of ``docs`` may have any name. Rows with a null key stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    return rows.join(beside_texts(gone.toDF("gone")), F.col("key") == F.col("gone"), "left_anti").select("row.*")
