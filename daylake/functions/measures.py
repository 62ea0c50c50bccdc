"""Shared report measures with consistent handling of nulls and sentinel values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit

from daylake.quoting import identifier

MONEY_TYPE = "decimal(28,2)"


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0. Collectors send -1 for an unknown size or duration."""
    return greatest(value, lit(0))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    return total(amount).cast(MONEY_TYPE)


def traffic_bytes() -> Column:
    """Return the combined download and upload bytes of a data usage row."""
    return clamp_non_negative("trafficdown") + clamp_non_negative("trafficup")


def filled_cells(columns: Iterable[str]) -> Column:
    """Count each row's non-null values across `columns`."""
    terms = [f"int({identifier(name)} IS NOT NULL)" for name in columns] or ["0"]
    # Sum pairwise to keep the expression tree shallow, even for wide feeds.
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return expr(terms[0]).cast("long")
