"""Select the days for a run and plan the net effect of loading them in order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from daylake.config import Retention
from daylake.days import LOAD_HOUR, LOOKBACK_DAYS, parse_day, shift, to_day_key


def base_day(run_time: datetime) -> int:
    """Return the latest complete day: yesterday at or after `LOAD_HOUR`, otherwise the day before yesterday."""
    return shift(to_day_key(run_time.date()), -1 if run_time.hour >= LOAD_HOUR else -2)


def lookback_days(run_time: datetime, num_days: int = LOOKBACK_DAYS) -> list[int]:
    """Return the days in a scheduled run's lookback window, newest first."""
    return [shift(base_day(run_time), -offset) for offset in range(num_days)]


def split_list(text: str) -> list[str]:
    """Split a comma-separated string into trimmed, non-empty entries."""
    return list(filter(None, map(str.strip, text.split(","))))


def parse_days(text: str) -> list[int]:
    return list(map(parse_day, split_list(text)))


@dataclass(frozen=True)
class LoadPlan:
    """The net effect of a run on one feed. A copy is created and dropped together with its day view.

    `reuse_copies` holds the days for which an interrupted run left a copy but did not write the table.
    """

    write_tables: frozenset[int]
    write_copies: frozenset[int]
    reuse_copies: frozenset[int]
    drop_tables: frozenset[int]
    drop_copies: frozenset[int]


def plan_load(
    days: Iterable[int],
    table_days: Iterable[int],
    copy_days: Iterable[int],
    retention: Retention,
    force: bool = False,
) -> LoadPlan:
    """Plan a load of `days`, given existing tables for `table_days` and copies for `copy_days`.

    The order of days matters: a stored day is skipped unless forced, and each loaded day expires
    older ones. Simulating these rules on day keys alone lets the run write all its days in one pass
    and avoid writing days that would expire in the same run.
    """
    initial_table_days = frozenset(table_days)
    initial_copy_days = frozenset(copy_days)
    table_days = set(initial_table_days)
    copy_days = set(initial_copy_days)
    reusable_days = set() if force else set(initial_copy_days)
    reuses_copy_by_day: dict[int, bool] = {}
    for day in days:
        if day in table_days and not force:
            continue
        reuses_copy_by_day[day] = day in reusable_days
        table_days.add(day)
        copy_days.add(day)
        table_days -= retention.expired_tables(table_days, day)
        copy_days -= retention.expired_copies(copy_days, day)
        reusable_days &= copy_days
    reused_days = frozenset(
        day for day, reuses_copy in reuses_copy_by_day.items() if reuses_copy
    )
    return LoadPlan(
        write_tables=frozenset(table_days.intersection(reuses_copy_by_day)),
        write_copies=frozenset(
            copy_days.intersection(reuses_copy_by_day) - reused_days
        ),
        reuse_copies=reused_days,
        drop_tables=initial_table_days - table_days,
        drop_copies=initial_copy_days - copy_days,
    )
