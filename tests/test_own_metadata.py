"""Test the catalog reports against metadata exported from a store."""

from daylake import Retention
from daylake.catalog.export import export_metadata
from daylake.catalog.jobs import job_history_summary
from daylake.catalog.lineage import view_lineage_closure, view_rebuild_order
from daylake.catalog.objects import (
    missing_day_tables,
    object_exists_check,
    retention_plan,
)
from daylake.catalog.registry import pending_materializations
from daylake.plans.day_load import DayLoad
from tests.support import to_multiset, events_feed, events_source


def test_catalog_reports_reflect_store_state_after_load(spark, store, tmp_path):
    feed = events_feed(retention=Retention(2, 4, 5))
    export_dir = str(tmp_path)
    load = DayLoad(store, feed, events_source(store, [(1, "row", 20251101)]))
    load.run([20251101, 20251104])
    load.create_views([20251105])

    export_metadata(store, [feed], export_dir)

    assert to_multiset(missing_day_tables(spark, export_dir)) == to_multiset(
        [("store.core.events_days", 20251102, 20251103, 2)]
    )
    assert to_multiset(
        pending_materializations(spark, export_dir).select("view_path")
    ) == to_multiset([("refs.core.events_20251105",)])
    assert to_multiset(
        object_exists_check(spark, export_dir, 20251104, 20251105)
    ) == to_multiset(
        [
            ("events", 20251104, True, True, True, True),
            ("events", 20251105, True, True, False, False),
        ]
    )
    expired_df = retention_plan(spark, export_dir, as_of=20251105).filter(
        "action = 'drop'"
    )
    assert to_multiset(expired_df.select("table_name")) == to_multiset(
        [("events_20251101",)]
    )
    assert to_multiset(
        view_lineage_closure(spark, export_dir)
        .filter("view_path = 'present.core.events'")
        .drop("view_path")
    ) == to_multiset(
        [
            ("semantic.core.events", 1, "VIEW"),
            ("store.core.events_days.events_20251101", 2, "TABLE"),
            ("store.core.events_days.events_20251104", 2, "TABLE"),
        ]
    )
    assert dict(
        view_rebuild_order(spark, export_dir).select("view_path", "level").collect()
    ) == {
        "refs.core.events_20251104": 1,
        "refs.core.events_20251105": 1,
        "store.copies.rfl_events_20251104": 1,
        "semantic.core.events": 1,
        "present.core.events": 2,
    }
    assert dict(
        job_history_summary(spark, export_dir)
        .groupBy("query_type")
        .sum("jobs")
        .collect()
    ) == {
        "ACCELERATOR_CREATE": 1,
        "LOAD": 2,
    }
