"""Date-range slices of a source and their view definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DateType

from daylake.config import Feed
from daylake.days import DAY_COLUMN, month_days, parse_day, to_date
from daylake.operators.daily import get_limit_sort_keys
from daylake.quoting import column_list
from daylake.sources.feeds import Source


@dataclass(frozen=True)
class Slice:
    """An inclusive range of days from `first` to `last`. Its view is named PREFIX_`suffix`."""

    first: int
    last: int
    suffix: str

    @classmethod
    def day(cls, day: int) -> Slice:
        return cls(day, day, f"{day:08d}")

    @classmethod
    def range(cls, first: int, last: int) -> Slice:
        return cls(first, last, f"{first:08d}_{last:08d}")

    @classmethod
    def month(cls, month: int) -> Slice:
        days = month_days(month)
        return cls(days[0], days[-1], f"{month:06d}")

    def view(self, prefix: str) -> str:
        return f"{prefix}_{self.suffix}"

    def query(self, source: Source, feed: Feed, columns: Sequence[str]) -> str:
        """Build the view's SQL. The bounds match the day column's data type to allow partition pruning."""
        first, last = (
            _format_day_bound(source, day) for day in (self.first, self.last)
        )
        condition = (
            f"{DAY_COLUMN} = {first}"
            if first == last
            else f"{DAY_COLUMN} BETWEEN {first} AND {last}"
        )
        from_clause = f"{source.table} WHERE {condition}"
        if feed.limit:
            row_number = f"row_number() OVER (PARTITION BY {DAY_COLUMN} ORDER BY {', '.join(get_limit_sort_keys(feed, columns))})"
            from_clause = f"(SELECT *, {row_number} AS _place FROM {from_clause}) WHERE _place <= {feed.limit}"
        return f"SELECT {column_list(columns)} FROM {from_clause}"


def _format_day_bound(source: Source, day: int) -> str:
    if isinstance(source.schema[DAY_COLUMN].dataType, DateType):
        return f"DATE '{to_date(parse_day(f'{day:08d}'))}'"
    return str(day)
