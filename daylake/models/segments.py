"""Segment subscribers by their usage of each service type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col, count_if, log1p

from daylake.concurrency import run_concurrently
from daylake.feeds import (
    CHARGING,
    DATA_USAGE,
    SUBSCRIBER_KEY,
    SUBSCRIPTIONS,
    SWITCH_CALLS,
)
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.inline import inline_table
from daylake.operators.union import union_labelled
from daylake.sources.tables import read_tables
from daylake.store import Store

COUNT_COLUMNS = {
    DATA_USAGE: "data_records",
    SWITCH_CALLS: "switch_records",
    CHARGING: "charge_records",
    SUBSCRIPTIONS: "product_records",
}

# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost result.
SEEDS = (1, 2, 3)


def count_usage_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each subscriber's rows in each of the four feeds."""
    usage_df = union_labelled(
        {table: feeds[table] for table in COUNT_COLUMNS},
        lambda df: df.select(SUBSCRIBER_KEY),
    )
    count_exprs = [
        count_if(col("source_table") == table).alias(name)
        for table, name in COUNT_COLUMNS.items()
    ]
    return (
        usage_df.filter(col(SUBSCRIBER_KEY).isNotNull())
        .groupBy(SUBSCRIBER_KEY)
        .agg(*count_exprs)
    )


def _log_count_features() -> list[Column]:
    return [log1p(name) for name in COUNT_COLUMNS.values()]


def fit_centroids(counts_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on log-transformed counts and return the centroids in ascending order of usage.

    Subscribers with identical counts become one weighted point, which makes each iteration much cheaper.
    """
    spark = counts_df.sparkSession
    checkpoints = Checkpoints(spark)
    points_df = checkpoints.save(counts_df.groupBy(*COUNT_COLUMNS.values()).count())
    features_df = points_df.select(
        array_to_vector(array(*_log_count_features())).alias("features"), "count"
    )

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=1e-3
        ).fit(features_df)
        return model.summary.trainingCost, [
            center.tolist() for center in model.clusterCenters()
        ]

    centroids = (
        [] if points_df.isEmpty() else min(run_concurrently(spark, fit, SEEDS))[1]
    )
    checkpoints.release()
    return sorted(centroids, key=sum)


def assign_segments(
    counts_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `segment`, the index of the nearest centroid."""
    distances = array(
        *(
            sum(
                (value - coord) ** 2
                for value, coord in zip(_log_count_features(), centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return counts_df.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def segment_subscribers(
    feeds: Mapping[str, DataFrame], model_dir: str, num_segments: int = 4
) -> DataFrame:
    """Cluster all subscribers and write the centroids as Parquet to the new directory `model_dir`."""
    counts_df = count_usage_by_feed(feeds)
    counts_df = Checkpoints(counts_df.sparkSession).save(counts_df)
    centroids = fit_centroids(counts_df, num_segments)
    schema = ", ".join(
        ["segment int", *(f"log_{name} double" for name in COUNT_COLUMNS.values())]
    )
    centroids_df = inline_table(
        counts_df.sparkSession,
        [(i, *centroid) for i, centroid in enumerate(centroids)],
        schema,
    )
    centroids_df.write.parquet(model_dir)
    return assign_segments(counts_df, centroids)


def subscriber_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every subscriber to one of four usage segments."""
    model_dir = Store.scratch(spark).location("models", "segment_means")
    return segment_subscribers(read_tables(spark, data_dir, COUNT_COLUMNS), model_dir)
