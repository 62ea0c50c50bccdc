"""Union multiple DataFrames by column name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union all DataFrames by column name, so differences in column order can't misalign values.

    A missing column raises an error, or is filled with nulls if `fill_missing` is set.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to unite")
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_labelled(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    label: str = "source_table",
) -> DataFrame:
    """Apply `transform` to each table and union the results, with the table name as the first column."""
    return union_all(
        transform(df).select(lit(name).alias(label), "*") for name, df in tables.items()
    )
