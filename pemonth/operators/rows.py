"""Row-level helpers shared by the stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one that sorts last by ``order`` (NULLs lowest).

    A keyed reduction (``max_by``) rather than a window, so Spark reduces
    map-side before the exchange; with equal orders the pick is arbitrary but
    the rows are then interchangeable for every caller here."""
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_kept")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])
