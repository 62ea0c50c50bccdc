"""Feed views and the metadata needed to recreate them in a new catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from daylake.concurrency import run_concurrently
from daylake.days import DAY_COLUMN, parse_days_from_names
from daylake.quoting import column_list, identifier
from daylake.store.catalog import Catalog, Layer
from daylake.store.table import StoredTable


@dataclass(frozen=True)
class Publication:
    """A feed's published source: the `prefix` day tables, or a materialized `copy` of a view with that prefix.

    `shown` lists the exposed columns, or is None for all. Both view names come from the feed's config.
    """

    feed: str
    prefix: str
    copy: str | None
    shown: list[str] | None
    union_view: str | None
    presentation_view: str | None


def define_views(
    catalog: Catalog, publication: Publication, table_name: str, columns: Sequence[str]
) -> None:
    """Create the union and presentation views over a table. Columns that were never stored are exposed as null."""
    stored_columns = {name.lower() for name in columns}
    union_view = catalog.name(Layer.SEMANTIC, publication.feed)
    select_list = ", ".join(
        (
            identifier(name)
            if name.lower() in stored_columns
            else f"CAST(NULL AS string) AS {identifier(name)}"
        )
        for name in (columns if publication.shown is None else publication.shown)
    )
    for layer, configured_name, query in (
        (
            Layer.SEMANTIC,
            publication.union_view,
            f"SELECT {column_list(columns)} FROM {table_name}",
        ),
        (
            Layer.PRESENT,
            publication.presentation_view,
            f"SELECT {select_list} FROM {union_view}",
        ),
    ):
        if configured_name:
            catalog.define(catalog.configured(configured_name), query)
        catalog.put_view(layer, publication.feed, query)


def sync_day_views(
    catalog: Catalog, prefix: str, day_tables: StoredTable, columns: Sequence[str]
) -> None:
    """Create a PREFIX_yyyyMMdd view for each stored day and remove the views of dropped days."""
    stored_days = set(day_tables.partitions())
    view_days = parse_days_from_names(prefix, catalog.views(Layer.DAYS))
    # A view's columns are fixed at creation, so all views must be recreated when the columns change.
    columns_match = bool(view_days) and catalog.read(
        Layer.DAYS, f"{prefix}_{min(view_days)}"
    ).columns == list(columns)

    def sync_view(day: int) -> None:
        if day in stored_days:
            create_view = catalog.put_view if day in view_days else catalog.add_view
            query = f"SELECT {column_list(columns)} FROM {day_tables.name} WHERE {DAY_COLUMN} = {day}"
            create_view(Layer.DAYS, f"{prefix}_{day}", query)
        else:
            catalog.drop_view(Layer.DAYS, f"{prefix}_{day}")

    run_concurrently(
        day_tables.spark,
        sync_view,
        stored_days ^ view_days if columns_match else stored_days | view_days,
    )
