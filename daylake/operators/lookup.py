"""Joins whose left side may have hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daylake.quoting import column_list

# Maximum number of numeric keys to broadcast, at most about 200 MB.
BROADCAST_KEYS = 2_000_000


def skew_safe_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a DataFrame aggregated by the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's own
    shuffles. An aggregate is already partitioned by its key, so Spark would reuse that partitioning and
    send a hot key to one task. Rebalancing the aggregate discards the partitioning. It is still
    broadcast if its runtime size is small enough.
    """
    return df.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return rows of `df` that match `lookup_df` on all lookup columns, using null-safe equality."""
    return _null_safe_join(df, lookup_df, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that `semi_join` would drop, preserving duplicates."""
    return _null_safe_join(df, lookup_df, "left_anti")


def _null_safe_join(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    join_key = f"struct({column_list(lookup_df.columns)})"
    return df.join(
        lookup_df.selectExpr(f"{join_key} AS _known"), expr(f"{join_key} = _known"), how
    )
