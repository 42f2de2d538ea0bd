"""Resolve repeated and corrected deliveries to the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Written as a grouped ``max`` over a struct that leads with the version column, so Spark
    combines map-side before the shuffle: a key delivered millions of times (or a hot group
    of copies) shrinks to one row per input partition before it moves. Rows equal in the
    key and the version are copies, so which of them wins does not matter; the struct
    comparison still makes the choice deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(F.col(version_col).alias(version_col), *[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in [version_col] + others]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first in ``order`` (a list of sort columns, NULLs placed by the caller).

    Uses ``min`` over a struct of the order columns followed by the row, so it aggregates
    map-side like ``latest_versions`` instead of sorting whole groups.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in others])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_v"))
    return first.select(*keys, *[F.col("_v")[c].alias(c) for c in others]).select(*df.columns)
