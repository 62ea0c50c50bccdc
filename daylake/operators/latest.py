"""Deduplicate rows to one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daylake.quoting import column_list, identifier


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, breaking ties on the other columns. Nulls sort lowest.

    This uses an aggregate rather than a ranking window: partial aggregation runs before the shuffle,
    so even a key with a billion versions causes no skew. The ordering is total, so deduplicating
    incrementally gives the same result however the rows are batched.
    """
    sort_cols = dict.fromkeys(
        [*order_by, *(name for name in df.columns if name not in keys)]
    )
    max_struct = expr(f"max(struct({column_list(sort_cols)}))").alias("_winner")
    select_exprs = [
        identifier(name) if name in keys else identifier("_winner", name)
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(max_struct).selectExpr(*select_exprs)
