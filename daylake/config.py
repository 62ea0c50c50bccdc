"""Feed settings and load requests, read from configuration tables or JSON files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from daylake.days import DAY_COLUMN, age
from daylake.errors import SettingsError

# Flag values treated as true, after trimming and lowercasing.
TRUTHY_STRINGS = ("true", "1", "yes", "y")


def is_truthy(flag: object) -> bool:
    return flag is True or (
        isinstance(flag, str) and flag.strip().lower() in TRUTHY_STRINGS
    )


@dataclass(frozen=True)
class Layout:
    """Partitioning, distribution and sort order of a copy's files. An empty field imposes no constraint."""

    partition_by: tuple[str, ...] = ()
    distribute_by: tuple[str, ...] = ()
    local_sort: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Layout:
        return cls(*(tuple(settings.get(field.name) or ()) for field in fields(cls)))


@dataclass(frozen=True)
class Retention:
    """Retention periods for copies and day tables, and the cleanup lookback window (None: unbounded), in days."""

    copy_days: int = 2
    table_days: int = 10
    lookback: int | None = 17

    def expired_copies(self, days: Iterable[int], as_of: int) -> set[int]:
        return self._expired(days, as_of, self.copy_days)

    def expired_tables(self, days: Iterable[int], as_of: int) -> set[int]:
        return self._expired(days, as_of, self.table_days)

    def _expired(
        self, days: Iterable[int], as_of: int, retention_days: int
    ) -> set[int]:
        lookback_days = float("inf") if self.lookback is None else self.lookback
        return {
            day
            for day in days
            if max(retention_days, 0) <= age(day, as_of) < lookback_days
        }


UNLIMITED_RETENTION = Retention(lookback=0)


@dataclass(frozen=True)
class Feed:
    """Source, storage and retention settings for one feed.

    `display` is None for a feed without a column list. An `active` feed is loaded when requested by
    name; it must also be `scheduled` for a run that specifies no feeds. A `month_copy` feed has
    no day tables, only a month-to-date copy. `source_folders` are the values of the source's second
    partition column to make visible before a day is read. `limit` caps the rows per day (0: unlimited).

    `source_database` overrides where a run looks for sources, and `target_folder` is the store's directory
    for the day tables. `union_view` and `presentation_view` are DATABASE.VIEW aliases for the feed's views.
    """

    name: str
    source: str
    view_prefix: str
    table_prefix: str
    display: tuple[str, ...] | None
    all_columns: bool = False
    active: bool = True
    scheduled: bool = True
    month_copy: bool = False
    retention: Retention = Retention()
    layout: Layout = Layout()
    source_folders: tuple[str, ...] = ()
    limit: int = 0
    view_schema: str = "refs.core"
    source_database: str | None = None
    target_folder: str | None = None
    union_view: str | None = None
    presentation_view: str | None = None

    def require_no_limit(self) -> None:
        """Raise if the feed has a row limit, which applies to a full day and can't be enforced per batch."""
        if self.limit:
            raise SettingsError(
                f"{self.name} has a row limit, so it can only be loaded by whole days"
            )

    def published(self, source_columns: Sequence[str]) -> tuple[str, ...]:
        """Return the columns of the feed's presentation view."""
        return tuple(source_columns) if self.all_columns else tuple(self.display or ())

    def stored(self, source_columns: Sequence[str]) -> tuple[str, ...]:
        """Return the feed's table columns: the published columns plus the day column, which is always stored."""
        return tuple(dict.fromkeys([*self.published(source_columns), DAY_COLUMN]))


@dataclass(frozen=True)
class DateBlock:
    """A request to append one day, or a range of days, of the named feeds."""

    start: str | None
    end: str | None
    feeds: tuple[str | None, ...]


def parse_columns(columns_json: str, feed_name: str) -> tuple[tuple[str, ...], Layout]:
    """Parse the display columns and layout from a JSON column list.

    Accepts `{FEED: {"columns": LIST}}`, `{"columns": LIST}` or just `LIST`. An entry is a
    display column if it is a plain name or has a truthy `display`.
    """
    try:
        document = json.loads(columns_json)
    except json.JSONDecodeError as error:
        raise SettingsError(
            f"the column list of {feed_name} isn't JSON: {error}"
        ) from None
    if isinstance(document, list):
        document = {"columns": document}
    if not isinstance(document, dict):
        raise SettingsError(
            f"the column list of {feed_name} is neither a list nor an object"
        )
    section = (
        document[feed_name] if isinstance(document.get(feed_name), dict) else document
    )
    names = (_get_display_column_name(entry) for entry in section.get("columns") or ())
    return tuple(dict.fromkeys(name for name in names if name)), Layout.from_settings(
        section
    )


def _get_display_column_name(entry: object) -> str | None:
    if isinstance(entry, dict):
        return entry.get("name") if is_truthy(entry.get("display")) else None
    return entry if isinstance(entry, str) else None


def feed_from_settings(settings: Mapping[str, Any]) -> Feed:
    """Build a feed from one configuration entry. Only `table_name` is required.

    Null settings fall back to their defaults, except that a null `is_active` disables the feed.
    """
    name = settings["table_name"]
    active_flag = settings.get("is_active", "yes")
    settings = {key: value for key, value in settings.items() if value is not None}
    columns_json = settings.get("columns_json")
    display, layout = (
        (None, Layout()) if columns_json is None else parse_columns(columns_json, name)
    )
    default_retention = Retention()
    return Feed(
        name=name,
        source=settings.get("hive_table_name", name),
        view_prefix=settings.get("ref_view_name", name),
        table_prefix=settings.get("s3_table_name", name),
        display=display,
        all_columns=is_truthy(settings.get("all_columns")),
        active=is_truthy(active_flag),
        scheduled=str(active_flag).strip().lower() == "true",
        month_copy=settings.get("elt_type") == "reflection",
        retention=Retention(
            copy_days=settings.get("ref_keep_days", default_retention.copy_days),
            table_days=settings.get("s3_keep_days", default_retention.table_days),
            lookback=settings.get("days_back_lookup", default_retention.lookback),
        ),
        layout=layout,
        source_folders=tuple(settings.get("source_folders") or ()),
        limit=int(settings.get("limit") or 0),
        view_schema=settings.get("ref_schema_name", Feed.view_schema),
        source_database=".".join(
            filter(None, map(settings.get, ("hive_source", "hive_schema_name")))
        )
        or None,
        target_folder=settings.get("s3_folder_name") or None,
        union_view=settings.get("symantic_view_name") or None,
        presentation_view=settings.get("ba_view_name") or None,
    )


def feeds_from_table(config_df: DataFrame) -> list[Feed]:
    """Load feeds from a configuration table (one row per feed), sorted by name."""
    feeds = (feed_from_settings(row.asDict()) for row in config_df.collect())
    return _validate_no_name_conflicts(sorted(feeds, key=lambda feed: feed.name))


def feeds_from_file(path: str) -> list[Feed]:
    """Load feeds from a JSON file, `{"tables": [SETTINGS]}` or `{NAME: SETTINGS}`. `columns_file` is relative to it."""
    document, feeds = _read_json(path), []
    entries = (
        document["tables"]
        if "tables" in document
        else [{"table_name": n} | s for n, s in document.items()]
    )
    for settings in entries:
        if settings.get("columns_file"):
            settings["columns_json"] = _read_text(
                Path(path).parent / settings["columns_file"]
            )
        feeds.append(feed_from_settings(settings))
    return _validate_no_name_conflicts(feeds)


def _validate_no_name_conflicts(feeds: list[Feed]) -> list[Feed]:
    """Raise if multiple feeds share a name or would write to the same views or tables."""
    values_by_setting = {
        "name": [feed.name for feed in feeds],
        "view prefix": [feed.view_prefix for feed in feeds],
        "table prefix": [feed.table_prefix for feed in feeds],
        "view": [
            view
            for feed in feeds
            for view in (feed.union_view, feed.presentation_view)
            if view
        ],
    }
    for setting, values in values_by_setting.items():
        if duplicates := [
            value
            for value, count in Counter(map(str.lower, values)).items()
            if count > 1
        ]:
            raise SettingsError(
                f"several feeds have the {setting} {', '.join(duplicates)}"
            )
    return feeds


def find_feed(feeds: Iterable[Feed], name: str) -> Feed:
    """Look up a feed by name (case-insensitive)."""
    feeds_by_name = {feed.name.lower(): feed for feed in feeds}
    if name.lower() not in feeds_by_name:
        raise SettingsError(
            f"unknown feed {name!r}; configured are {', '.join(sorted(feeds_by_name))}"
        )
    return feeds_by_name[name.lower()]


def blocks_from_table(date_blocks_df: DataFrame) -> list[DateBlock]:
    """Read load requests from a date block table, ordered by block number."""
    rows = sorted(date_blocks_df.collect(), key=lambda row: row.block_no)
    return [
        DateBlock(row.start_date, row.end_date, tuple(row.feed_names or ()))
        for row in rows
    ]


def blocks_from_file(path: str) -> list[DateBlock]:
    """Read load requests from a JSON file of the form `{"dates": [{LABEL: {"start_date", "end_date", "tables"}}]}`."""
    return [
        DateBlock(
            block.get("start_date"),
            block.get("end_date"),
            tuple(block.get("tables") or ()),
        )
        for blocks_by_label in _read_json(path)["dates"]
        for block in blocks_by_label.values()
    ]


def _read_text(path: Path) -> str:
    if not path.is_file():
        raise SettingsError(f"the configuration file {path} doesn't exist")
    return path.read_text(encoding="utf-8")


def _read_json(path: str) -> dict[str, Any]:
    try:
        return json.loads(_read_text(Path(path)))
    except json.JSONDecodeError as error:
        raise SettingsError(
            f"the configuration file {path} isn't JSON: {error}"
        ) from None
