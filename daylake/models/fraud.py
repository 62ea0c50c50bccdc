"""Score subscribers for SIM-box bypass fraud.

A SIM box terminates international calls as cheap local ones. Its SIMs call many distinct numbers all
day, rarely receive calls, send no SMS, incur only voice charges, stay on one switch and share a
device with many other SIMs. The heuristic score is a weighted mean of these indicators and needs
no labels. Where closed investigations are available, a model learns the weights from their verdicts.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from daylake.days import to_date
from daylake.feeds import CHARGING, SUBSCRIBER_KEY, SWITCH_CALLS
from daylake.models.classifier import train_classifier, predict_probability
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.lookup import skew_safe_join
from daylake.reports.calls import VOICE_SERVICES, is_outgoing, segment_number
from daylake.reports.subscribers import valid_imei
from daylake.sources.tables import read_table, read_tables
from daylake.store import Store

# Device sharing is weighted highest: SIM boxes rotate SIMs to keep calls per SIM low; busy offices share no devices.
WEIGHTS = {
    "shared_equipment": 0.4,
    "one_way_calling": 0.2,
    "scattered_targets": 0.1,
    "voice_only_charges": 0.1,
    "no_texting": 0.1,
    "stationary": 0.1,
}

# Smoothing pseudocount added to each ratio's denominator, so a few calls carry little weight.
ORDINARY_EVENTS = 5

SUSPECT_SCORE = 0.5


def _aggregate_call_activity(calls_df: DataFrame) -> DataFrame:
    record_type = col("record_type")
    per_switch_df = calls_df.groupBy(SUBSCRIBER_KEY, "msc_address").agg(
        count_if(is_outgoing()).alias("outgoing_calls"),
        count_if(record_type == "MTC").alias("incoming_calls"),
        count_if(record_type == "SMSMO").alias("texts"),
    )
    return per_switch_df.groupBy(SUBSCRIBER_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("outgoing_calls", "incoming_calls", "texts")
        ),
        F.max(when(col("msc_address").isNotNull(), col("outgoing_calls"))).alias(
            "calls_at_main_switch"
        ),
    )


def _count_called_numbers(calls_df: DataFrame) -> DataFrame:
    called_numbers = count_distinct("standarized_terminating").alias("called_numbers")
    return calls_df.filter(is_outgoing()).groupBy(SUBSCRIBER_KEY).agg(called_numbers)


def _count_sims_per_device(calls_df: DataFrame) -> DataFrame:
    subscriber_devices_df = (
        calls_df.select(SUBSCRIBER_KEY, valid_imei().alias("device"))
        .dropna()
        .distinct()
    )
    sim_counts_df = skew_safe_join(
        subscriber_devices_df, subscriber_devices_df.groupBy("device").count(), "device"
    )
    return sim_counts_df.groupBy(SUBSCRIBER_KEY).agg(
        F.max("count").alias("sims_on_device")
    )


def _count_charges(charges_df: DataFrame) -> DataFrame:
    is_voice = col("servicetypeenrich").isin(*VOICE_SERVICES)
    return charges_df.groupBy(SUBSCRIBER_KEY).agg(
        count("*").alias("charges"), count_if(is_voice).alias("voice_charges")
    )


def compute_bypass_scores(calls_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Compute the fraud indicators and `fraud_score` (all 0 to 1) and the `suspect` flag per calling subscriber."""
    calls_df = calls_df.filter(
        col(SUBSCRIBER_KEY).isNotNull() & (segment_number() == 1)
    )
    profiles_df = _aggregate_call_activity(calls_df).filter(col("outgoing_calls") > 0)
    for metrics_df in (
        _count_called_numbers(calls_df),
        _count_sims_per_device(calls_df),
        _count_charges(charges_df),
    ):
        profiles_df = profiles_df.join(metrics_df, SUBSCRIBER_KEY, "left")

    def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / (denominator + ORDINARY_EVENTS)

    outgoing_calls = col("outgoing_calls")
    other_sims = greatest(col("sims_on_device") - 1, lit(0))
    indicators = {
        "one_way_calling": smoothed_ratio(
            outgoing_calls, outgoing_calls + col("incoming_calls")
        ),
        "shared_equipment": smoothed_ratio(other_sims, other_sims),
        "scattered_targets": smoothed_ratio(col("called_numbers"), outgoing_calls),
        "voice_only_charges": smoothed_ratio(col("voice_charges"), col("charges")),
        "no_texting": smoothed_ratio(outgoing_calls, outgoing_calls + col("texts")),
        "stationary": smoothed_ratio(col("calls_at_main_switch"), outgoing_calls),
    }
    score = sum(weight * indicators[name] for name, weight in WEIGHTS.items())
    return profiles_df.fillna(0).select(
        SUBSCRIBER_KEY,
        "outgoing_calls",
        "incoming_calls",
        "called_numbers",
        "sims_on_device",
        *(indicator.alias(name) for name, indicator in indicators.items()),
        score.alias("fraud_score"),
        (score >= SUSPECT_SCORE).alias("suspect"),
    )


def train_and_score_simbox_model(
    scores_df: DataFrame, cases_df: DataFrame, model_dir: str
) -> DataFrame:
    """Train on case verdicts, save to `model_dir` and add `simbox_probability` to `compute_bypass_scores` output."""
    scores_df = Checkpoints(scores_df.sparkSession).save(scores_df)
    labels_df = cases_df.filter("verdict IN ('SIMBOX', 'CLEARED')").selectExpr(
        SUBSCRIBER_KEY, "verdict = 'SIMBOX' AS label"
    )
    examples_df = (
        scores_df.join(labels_df, SUBSCRIBER_KEY)
        .groupBy(*WEIGHTS, "label")
        .agg(count("*").alias("weight"))
    )
    train_classifier(
        examples_df,
        VectorAssembler(inputCols=list(WEIGHTS), outputCol="features"),
        model_dir,
        penalty=0.001,
    )
    return predict_probability(scores_df, model_dir, "simbox_probability")


def simbox_case_model(
    spark: SparkSession, data_dir: str, closed_by: int = 20251227
) -> DataFrame:
    """Score all calling subscribers with a model trained on SIM-box cases closed on or before `closed_by`."""
    cases_df = read_table(spark, data_dir, "simbox_cases").filter(
        col("closed_ts").cast("date") <= to_date(closed_by)
    )
    model_dir = Store.scratch(spark).location("models", "simbox")
    return train_and_score_simbox_model(
        bypass_fraud_scoring(spark, data_dir), cases_df, model_dir
    )


def bypass_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all calling subscribers for SIM-box bypass fraud."""
    return compute_bypass_scores(
        *read_tables(spark, data_dir, [SWITCH_CALLS, CHARGING]).values()
    )
