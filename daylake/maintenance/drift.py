"""Detect schema drift between stored day tables and the currently published columns."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.plans.publish import publish
from daylake.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between the columns in a day's files and the published columns."""

    missing: tuple[str, ...]
    surplus: tuple[str, ...]
    reordered: bool


def detect_schema_drift(store: Store, feed: Feed) -> dict[int, SchemaDrift]:
    """Return the drift for each day whose columns differ from the published ones. Reads only file footers."""
    tables = store.feed_tables(feed)
    expected = [name for name in feed.published(tables.columns) if name != DAY_COLUMN]
    return {
        day: SchemaDrift(
            missing=tuple(name for name in expected if name not in actual),
            surplus=tuple(name for name in actual if name not in expected),
            reordered=[name for name in actual if name in expected]
            != [name for name in expected if name in actual],
        )
        for day, actual in tables.written_columns().items()
        if actual != expected
    }


def republish(store: Store, feed: Feed) -> dict[int, SchemaDrift]:
    """Replace the views after a schema change and report the days with schema drift.

    No data is rewritten: columns are resolved by name, and missing columns read as null.
    """
    drift_by_day = detect_schema_drift(store, feed)
    for drift in dict.fromkeys(drift_by_day.values()):
        log.warning(
            "%s: %s on %s",
            feed.name,
            drift,
            [day for day in drift_by_day if drift_by_day[day] == drift],
        )
    publish(store, feed)
    return drift_by_day
