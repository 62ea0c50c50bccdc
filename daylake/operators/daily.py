"""Per-day summaries and limits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.operators.inline import inline_table
from daylake.operators.ranking import top_per_group
from daylake.quoting import column_list


def get_distinct_days(df: DataFrame) -> list[int]:
    """Return the distinct days in `df` in ascending order."""
    return sorted(day for (day,) in df.select(DAY_COLUMN).distinct().collect())


def count_rows_per_day(
    df: DataFrame, days: Iterable[int], *measures: Column
) -> DataFrame:
    """Compute `row_count` and any extra `measures` for each of `days`, filling numeric nulls with 0."""
    calendar_df = inline_table(
        df.sparkSession, [(day,) for day in days], f"{DAY_COLUMN} int"
    )
    counts_df = df.groupBy(DAY_COLUMN).agg(count("*").alias("row_count"), *measures)
    return calendar_df.join(counts_df, DAY_COLUMN, "left").fillna(0)


def get_limit_sort_keys(feed: Feed, columns: Iterable[str]) -> list[str]:
    """Return the SQL sort expressions used to apply a feed's daily row limit.

    Rows are ordered by a hash of their values, with no ties between distinct rows. Display columns take
    precedence, so a view, a copy and a table select the same rows even if their other columns differ.
    """
    display_cols = list(feed.display or [DAY_COLUMN])
    return [
        f"xxhash64({column_list(display_cols)})",
        f"struct({column_list(dict.fromkeys([*display_cols, *columns]))})",
    ]


def limit_per_day(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each day's first `feed.limit` rows by `get_limit_sort_keys`, or all rows if there is no limit."""
    if not feed.limit:
        return df
    return top_per_group(
        df,
        [DAY_COLUMN],
        list(map(expr, get_limit_sort_keys(feed, df.columns))),
        feed.limit,
    ).drop("position")
