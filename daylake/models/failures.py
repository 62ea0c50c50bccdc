"""Predict subscription request failures."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, log1p, replace, trim

from daylake.days import DAY_COLUMN
from daylake.feeds import SUBSCRIPTIONS
from daylake.functions.measures import coalesce_zero
from daylake.functions.text import normalize_code, to_amount
from daylake.models.classifier import train_classifier, predict_probability
from daylake.sources.tables import read_table
from daylake.store import Store

CATEGORICAL_COLUMNS = (
    "channel_name",
    "product_id",
    "product_type",
    "product_subtype",
    "action",
    "charging_node",
)

# Feature hashing keeps the model size fixed and handles unseen categories without errors.
NUM_HASHED_FEATURES = 4096


def request_features() -> dict[str, Column]:
    """Return expressions for the features available at request time."""
    amount = to_amount(replace(trim("charging_amount"), lit(",")))
    return {
        **{name: normalize_code(col(name)) for name in CATEGORICAL_COLUMNS},
        "hour_of_day": hour("event_timestamp_enrich").cast("string"),
        "log_amount": F.round(log1p(coalesce_zero(amount)), 1),
    }


def label_completed_requests(events_df: DataFrame) -> DataFrame:
    """Filter to events that succeeded or failed and add the boolean label `failed`."""
    status = normalize_code(col("status"))
    return events_df.filter(status.isin("SUCCESS", "FAILURE")).withColumn(
        "failed", status == "FAILURE"
    )


def train_failure_model(requests_df: DataFrame, model_dir: str) -> None:
    """Train on labelled requests, aggregating identical examples into one weighted row before fitting."""
    features = request_features()
    examples_df = (
        requests_df.withColumns(features)
        .groupBy(*features, col("failed").alias("label"))
        .agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    train_classifier(examples_df, hasher, model_dir, penalty=0.02)


def score_requests(requests_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `failure_probability` from the model saved in `model_dir`. Categorical columns are returned normalized."""
    scored_df = predict_probability(
        requests_df.withColumns(request_features()), model_dir, "failure_probability"
    )
    return scored_df.select(*requests_df.columns, "failure_probability")


def subscription_failure_model(
    spark: SparkSession, data_dir: str, train_until: int = 20251122
) -> DataFrame:
    """Train on requests through `train_until` and return predictions and actual outcomes for later ones."""
    requests_df = label_completed_requests(read_table(spark, data_dir, SUBSCRIPTIONS))
    model_dir = Store.scratch(spark).location("models", "subscription_failure")
    train_failure_model(requests_df.filter(col(DAY_COLUMN) <= train_until), model_dir)
    scored_df = score_requests(
        requests_df.filter(col(DAY_COLUMN) > train_until), model_dir
    )
    return scored_df.select(
        "msg_unique_id_enrich", DAY_COLUMN, "failed", "failure_probability"
    )
