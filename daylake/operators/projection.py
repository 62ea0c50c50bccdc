"""Select columns by their literal names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from daylake.quoting import identifier


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, treating dots and spaces as part of the name."""
    return df.selectExpr(*map(identifier, columns))
