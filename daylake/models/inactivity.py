"""Predict which data subscribers will become inactive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from daylake.days import DAY_COLUMN, shift
from daylake.feeds import DATA_USAGE, SUBSCRIBER_KEY
from daylake.functions.days import key_to_date
from daylake.functions.measures import total
from daylake.models.classifier import train_classifier, predict_probability
from daylake.sources.tables import read_table
from daylake.store import Store

HISTORY_DAYS = 14
HORIZON_DAYS = 7


def _feature_expressions() -> dict[str, Column]:
    """Return usage volume, frequency and recency features as aggregates over (age, records) rows."""
    age = col("age")

    def sum_records(min_age: int, max_age: int) -> Column:
        return total(when(age.between(min_age, max_age), col("records")))

    total_records = sum_records(0, HISTORY_DAYS - 1)
    idle_days = F.min(when(age >= 0, age))
    return {
        "last_days": log1p(sum_records(0, 2)),
        "last_week": log1p(sum_records(0, 6)),
        "week_before": log1p(sum_records(7, HISTORY_DAYS - 1)),
        "active_days": log1p(count_if(age >= 0)),
        "idle_days": idle_days,
        "records_missed": log1p(idle_days * total_records / HISTORY_DAYS),
    }


def build_usage_snapshots(usage_df: DataFrame, days: Sequence[int]) -> DataFrame:
    """Build features as of each of `days` for subscribers active in the two weeks ending on that day.
    The `went_silent` label is true if the subscriber has no usage in the following week.
    """
    in_date_range = col(DAY_COLUMN).between(
        shift(min(days), 1 - HISTORY_DAYS), shift(max(days), HORIZON_DAYS)
    )
    daily_df = (
        usage_df.filter(in_date_range & col(SUBSCRIBER_KEY).isNotNull())
        .groupBy(SUBSCRIBER_KEY, DAY_COLUMN)
        .agg(count("*").alias("records"))
    )
    with_age_df = (
        daily_df.withColumn("as_of", explode(lit(list(days))))
        .withColumn(
            "age", datediff(key_to_date(col("as_of")), key_to_date(col(DAY_COLUMN)))
        )
        .filter(col("age").between(-HORIZON_DAYS, HISTORY_DAYS - 1))
    )
    features = [feature.alias(name) for name, feature in _feature_expressions().items()]
    snapshots_df = with_age_df.groupBy(SUBSCRIBER_KEY, "as_of").agg(
        *features, (F.min("age") >= 0).alias("went_silent")
    )
    return snapshots_df.filter(col("idle_days").isNotNull())


def train_inactivity_model(usage_df: DataFrame, as_of: int, model_dir: str) -> None:
    """Train the classifier on the two latest weekly snapshots whose labels are known on day `as_of`."""
    snapshots_df = build_usage_snapshots(
        usage_df, [shift(as_of, -HORIZON_DAYS), shift(as_of, -2 * HORIZON_DAYS)]
    )
    feature_cols = list(_feature_expressions())
    training_df = snapshots_df.groupBy(
        *feature_cols, col("went_silent").alias("label")
    ).agg(count("*").alias("weight"))
    train_classifier(
        training_df,
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        model_dir,
        penalty=0.01,
    )


def score_subscribers(usage_df: DataFrame, as_of: int, model_dir: str) -> DataFrame:
    """Predict each recently active subscriber's `silence_probability` for the week after `as_of`."""
    scored_df = predict_probability(
        build_usage_snapshots(usage_df, [as_of]), model_dir, "silence_probability"
    )
    return scored_df.select(SUBSCRIBER_KEY, "went_silent", "silence_probability")


def subscriber_inactivity_model(
    spark: SparkSession, data_dir: str, as_of: int = 20251125
) -> DataFrame:
    """Train on usage up to `as_of` and return the next week's predicted and actual inactivity."""
    usage_df = read_table(spark, data_dir, DATA_USAGE)
    model_dir = Store.scratch(spark).location("models", "subscriber_inactivity")
    train_inactivity_model(usage_df, as_of, model_dir)
    return score_subscribers(usage_df, as_of, model_dir)
