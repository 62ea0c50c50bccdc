"""View lineage: upstream dependencies, rebuild order and cleanup impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    when,
)

from daylake.catalog.objects import preview_cleanup, is_view, object_path
from daylake.days import DAY_COLUMN
from daylake.feeds import LAST_DAY
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.graph import compute_node_heights, shortest_paths
from daylake.sources.tables import read_table, read_tables
from daylake.store.catalog import Layer, listed_schema


def _get_direct_dependencies(catalog: DataFrame) -> DataFrame:
    """Return (src, dst, table_type of dst) per direct view dependency; `dst` is null if the view has none."""
    edges = catalog.filter(is_view()).select(
        object_path().alias("src"), explode_outer("reads_from").alias("dst")
    )
    return edges.join(
        catalog.select(object_path().alias("dst"), "table_type"), "dst", "left"
    )


def find_upstream_objects(
    catalog: DataFrame, target_leaves: DataFrame | None = None
) -> DataFrame:
    """Return each view's transitive dependencies with their minimum depth and type (or 'MISSING').

    Most dependencies are tables, which are leaf nodes, so only view-to-view edges are traversed and leaf
    edges are joined once at the end. If `target_leaves` is given, leaves are limited to its `path` values.
    """
    table_type = coalesce("table_type", lit("MISSING")).alias("table_type")
    edges = (
        _get_direct_dependencies(catalog)
        .filter(col("dst").isNotNull())
        .select("src", "dst", table_type)
    )
    if target_leaves is not None:
        target_edges = edges.filter(~is_view()).join(
            target_leaves, col("dst") == col("path"), "left_semi"
        )
        edges = edges.filter(is_view()).unionByName(target_edges)
    edges = Checkpoints(catalog.sparkSession).save(edges)
    view_depths = shortest_paths(edges.filter(is_view()))
    leaf_edges = edges.filter(~is_view())
    indirect_leaf_depths = view_depths.selectExpr(
        "src", "dst AS via", "depth + 1 AS depth"
    ).join(leaf_edges.withColumnRenamed("src", "via"), "via")
    leaf_depths = (
        indirect_leaf_depths.drop("via")
        .unionByName(leaf_edges.withColumn("depth", lit(1)))
        .groupBy("src", "dst", "table_type")
        .agg(F.min("depth").alias("depth"))
    )
    return leaf_depths.unionByName(
        view_depths.withColumn("table_type", lit("VIEW"))
    ).selectExpr(
        "src AS view_path",
        "dst AS upstream_path",
        "depth",
        "table_type AS upstream_type",
    )


def compute_rebuild_levels(catalog: DataFrame) -> DataFrame:
    """Compute each view's topological level, so that views can be rebuilt after their dependencies.

    The level is null if the view's lineage contains a cycle ('cyclic') or a missing object ('broken').
    """
    edges = _get_direct_dependencies(catalog).select(
        col("src").alias("node"),
        when(is_view(), col("dst")).alias("next"),
        (col("dst").isNotNull() & col("table_type").isNull()).alias("flagged"),
    )
    state = (
        when(col("height").isNull(), "cyclic")
        .when(col("flagged"), "broken")
        .otherwise("ok")
    )
    return compute_node_heights(edges).select(
        col("node").alias("view_path"),
        state.alias("state"),
        when(state == "ok", col("height")).alias("level"),
    )


def find_affected_views(catalog: DataFrame, config: DataFrame, as_of: int) -> DataFrame:
    """Find retained views that depend, directly or transitively, on objects a cleanup on `as_of` would drop.

    Cleanup recreates the union views, so a view that reads day tables only through them just loses rows
    ('shrinks'). One that references a dropped object, directly or via other views, becomes invalid ('breaks').
    """
    cleanup_plan = preview_cleanup(catalog, config, as_of)
    dropped = cleanup_plan.filter(col("action") == "drop").select(
        object_path().alias("path"), DAY_COLUMN
    )
    non_semantic_views = catalog.filter(
        is_view() & (lower("table_schema") != listed_schema(Layer.SEMANTIC))
    )
    broken_views = (
        non_semantic_views.select(
            object_path().alias("view"), explode("reads_from").alias("path")
        )
        .join(dropped, "path", "left_semi")
        .selectExpr("view AS path", "true AS breaks")
        .distinct()
    )
    upstream = find_upstream_objects(catalog, dropped).selectExpr(
        "view_path", "upstream_path AS path"
    )
    affected_dependencies = upstream.join(
        dropped.unionByName(broken_views, allowMissingColumns=True), "path"
    )
    return (
        affected_dependencies.unionByName(
            broken_views.withColumnRenamed("path", "view_path"),
            allowMissingColumns=True,
        )
        .groupBy("view_path")
        .agg(
            when(F.max("breaks"), "breaks").otherwise("shrinks").alias("effect"),
            count(DAY_COLUMN).alias("lost_objects"),
            F.min(DAY_COLUMN).alias("first_lost_day"),
            F.max(DAY_COLUMN).alias("last_lost_day"),
        )
        .join(dropped.withColumnRenamed("path", "view_path"), "view_path", "left_anti")
    )


def view_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full lineage of every view in the catalog."""
    return find_upstream_objects(read_table(spark, data_dir, "catalog_objects"))


def view_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebuild order of all views in the catalog."""
    return compute_rebuild_levels(read_table(spark, data_dir, "catalog_objects"))


def cleanup_impact(
    spark: SparkSession, data_dir: str, as_of: int = LAST_DAY
) -> DataFrame:
    """List the views that would lose rows or break in the next cleanup."""
    return find_affected_views(
        *read_tables(spark, data_dir, ["catalog_objects", "feed_config"]).values(),
        as_of,
    )
