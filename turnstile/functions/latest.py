"""The latest row of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by `order_by`, then by all other columns.

    Every task reduces its own rows first, so a key with very many rows moves as a few.
    """
    others = [c for c in rows.columns if c != key and c not in order_by]
    latest = rows.groupBy(key).agg(F.max(F.struct(*order_by, *others)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in (*order_by, *others)])
