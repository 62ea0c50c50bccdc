"""Date arithmetic on day keys, the yyyyMMdd integers that feeds are partitioned by."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta

from daylake.errors import SettingsError

DAY_COLUMN = "tbl_dt"

# A day's data is considered complete at this hour of the following morning.
LOAD_HOUR = 8

# Each scheduled run covers this many days, so later runs backfill a missed one.
LOOKBACK_DAYS = 3


def to_day_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def to_date(key: int) -> date:
    return date(key // 10000, key // 100 % 100, key % 100)


def is_real(key: int) -> bool:
    try:
        to_date(key)
    except ValueError:
        return False
    return True


def shift(key: int, days: int) -> int:
    return to_day_key(to_date(key) + timedelta(days=days))


def age(key: int, as_of: int) -> int:
    """Return the number of calendar days from `key` to `as_of`, negative if `key` is later."""
    return (to_date(as_of) - to_date(key)).days


def span(start_day: int, end_day: int) -> list[int]:
    """Return the day keys from `start_day` to `end_day`, inclusive."""
    return [shift(start_day, offset) for offset in range(age(start_day, end_day) + 1)]


def month_days(month: int) -> list[int]:
    """Return all day keys in a yyyyMM month."""
    if not is_real(month * 100 + 1):
        raise SettingsError(f"{month} is not a month written as yyyyMM")
    return list(filter(is_real, range(month * 100 + 1, month * 100 + 32)))


def parse_day(text: str) -> int:
    """Parse a valid date in yyyyMMdd or yyyy-MM-dd format into a day key."""
    format_match = re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text.strip())
    if not (format_match and is_real(parse_bound(text))):
        raise SettingsError(
            f"{text!r} is not a real day written as yyyyMMdd or yyyy-MM-dd"
        )
    return parse_bound(text)


def parse_bound(text: str) -> int:
    """Parse an eight-digit bound for a day key range. Invalid dates such as 2025-11-31 are accepted."""
    digits = text.strip().replace("-", "")
    if not re.fullmatch(r"[0-9]{8}", digits):
        raise SettingsError(f"{text!r} is not eight digits with optional dashes")
    return int(digits)


def parse_days_from_names(prefix: str, names: Iterable[str]) -> set[int]:
    """Extract valid day keys from names matching PREFIX_yyyyMMdd (case-insensitive)."""
    matches = map(
        re.compile(rf"{re.escape(prefix)}_([0-9]{{8}})", re.IGNORECASE).fullmatch, names
    )
    return set(filter(is_real, (int(match[1]) for match in matches if match)))
