"""Evaluate model accuracy on held-out days."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from daylake.models.failures import subscription_failure_model
from daylake.models.forecast import hourly_volume_forecast
from daylake.models.fraud import (
    WEIGHTS,
    bypass_fraud_scoring,
    compute_bypass_scores,
    simbox_case_model,
)
from daylake.models.inactivity import subscriber_inactivity_model
from daylake.models.segments import (
    COUNT_COLUMNS,
    segment_subscribers,
    subscriber_usage_segments,
)
from daylake.operators.inline import inline_table
from daylake.sources.tables import read_table, read_tables, table_path
from tests.support import to_multiset, connect_duckdb


def area_under_roc(rows):
    labels, scores = map(np.array, zip(*rows, strict=True))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.fixture
def altered(spark, sample_dir, tmp_path):
    """Provide a function that writes a transformed sample table and returns its data directory."""

    def write_transformed_table(table_name, transform):
        transform(read_table(spark, sample_dir, table_name)).write.parquet(
            table_path(str(tmp_path), table_name)
        )
        return str(tmp_path)

    return write_transformed_table


def test_forecast_outperforms_hourly_mean_baseline(spark, large_dir):
    forecast_pdf = hourly_volume_forecast(spark, large_dir).toPandas()
    query = "SELECT count(*) / (28 * 24) FROM dpi_cdr WHERE tbl_dt <= 20251125 AND hr BETWEEN 0 AND 23"
    (hourly_mean,) = connect_duckdb(large_dir).execute(query).fetchone()
    assert (
        forecast_pdf.actual_rows - forecast_pdf.forecast_rows
    ).abs().mean() <= 0.3 * (forecast_pdf.actual_rows - hourly_mean).abs().mean()


def test_forecast_includes_every_hour_with_actual_volume(spark, any_dir):
    forecasts = hourly_volume_forecast(spark, any_dir).collect()
    query = "SELECT tbl_dt, hr, count(*) FROM dpi_cdr WHERE tbl_dt BETWEEN 20251126 AND 20251202 GROUP BY ALL"
    expected_volumes = [
        row
        for row in connect_duckdb(any_dir).execute(query).fetchall()
        if row[1] in range(24)
    ]
    assert len(forecasts) == 7 * 24 and all(
        0 <= row.forecast_rows < math.inf for row in forecasts
    )
    assert to_multiset(row[:3] for row in forecasts if row.actual_rows) == to_multiset(
        expected_volumes
    )


def test_failure_model_meets_auc_threshold(spark, large_dir):
    predictions_df = subscription_failure_model(spark, large_dir)
    assert (
        area_under_roc(predictions_df.select("failed", "failure_probability").collect())
        >= 0.78
    )


def test_failure_model_scores_every_holdout_request(spark, any_dir):
    predictions = subscription_failure_model(spark, any_dir).collect()
    query = """
        SELECT msg_unique_id_enrich, tbl_dt, upper(trim(status, ' ')) = 'FAILURE' FROM cis_cdr
        WHERE tbl_dt > 20251122 AND upper(trim(status, ' ')) IN ('SUCCESS', 'FAILURE')
    """
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        connect_duckdb(any_dir).execute(query).fetchall()
    )
    assert all(0 <= row.failure_probability <= 1 for row in predictions)


def test_inactivity_model_meets_auc_threshold(spark, large_dir):
    predictions_df = subscriber_inactivity_model(spark, large_dir)
    assert (
        area_under_roc(
            predictions_df.select("went_silent", "silence_probability").collect()
        )
        >= 0.8
    )


def test_inactivity_model_scores_every_recently_active_subscriber(spark, any_dir):
    predictions = subscriber_inactivity_model(spark, any_dir).collect()
    query = """
        SELECT msisdn_key, NOT bool_or(tbl_dt BETWEEN 20251126 AND 20251202) FROM dpi_cdr
        WHERE msisdn_key IS NOT NULL GROUP BY 1 HAVING bool_or(tbl_dt BETWEEN 20251112 AND 20251125)
    """
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        connect_duckdb(any_dir).execute(query).fetchall()
    )
    assert all(0 <= row.silence_probability <= 1 for row in predictions)


def without_last_week(usage):
    return usage.where("tbl_dt <= 20251125")


def with_later_requests_failing(events):
    return events.withColumn(
        "status",
        expr("if(tbl_dt > 20251122 AND status = 'SUCCESS', 'FAILURE', status)"),
    )


@pytest.mark.parametrize(
    ("model", "table", "other_future"),
    [
        (hourly_volume_forecast, "dpi_cdr", without_last_week),
        (subscriber_inactivity_model, "dpi_cdr", without_last_week),
        (subscription_failure_model, "cis_cdr", with_later_requests_failing),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, altered, model, table, other_future
):
    baseline_rows, altered_rows = (
        model(spark, data_dir).collect()
        for data_dir in (sample_dir, altered(table, other_future))
    )
    assert to_multiset(row[:-1] for row in baseline_rows) != to_multiset(
        row[:-1] for row in altered_rows
    )
    assert sorted(row[-1] for row in baseline_rows) == pytest.approx(
        sorted(row[-1] for row in altered_rows), abs=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segmentation_has_low_within_cluster_variance_and_saves_centroids(
    spark, request, tmp_path, folder
):
    feeds = read_tables(spark, request.getfixturevalue(folder), COUNT_COLUMNS)
    segments_pdf = segment_subscribers(feeds, str(tmp_path / "means")).toPandas()

    features = np.log1p(segments_pdf[list(COUNT_COLUMNS.values())].to_numpy(float))
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.45 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    saved_centroids_pdf = (
        spark.read.parquet(str(tmp_path / "means"))
        .orderBy("segment")
        .drop("segment")
        .toPandas()
    )
    assert saved_centroids_pdf.to_numpy() == pytest.approx(centroids, abs=0.01)


def test_every_subscriber_is_assigned_a_segment(spark, any_dir):
    assignments = subscriber_usage_segments(spark, any_dir).collect()
    union_sql = " UNION ALL ".join(
        f"SELECT msisdn_key, '{table}' AS feed FROM {table}" for table in COUNT_COLUMNS
    )
    counts_sql = ", ".join(
        f"count(*) FILTER (feed = '{table}')" for table in COUNT_COLUMNS
    )
    query = f"SELECT msisdn_key, {counts_sql} FROM ({union_sql}) WHERE msisdn_key IS NOT NULL GROUP BY 1"
    assert to_multiset(row[:-1] for row in assignments) == to_multiset(
        connect_duckdb(any_dir).execute(query).fetchall()
    )
    assert {row.segment for row in assignments} <= {0, 1, 2, 3}


def test_fraud_scoring_flags_simbox_but_not_call_centre_or_family(spark):
    # All phone numbers and handset IDs are synthetic test data.
    def make_cdrs(key, record_type, count, num_destinations, handset, num_switches=1):
        return [
            (
                key,
                record_type,
                0,
                f"msc{i % num_switches}",
                f"999{i % num_destinations}",
                f"{handset:015d}",
            )
            for i in range(count)
        ]

    simbox_keys = range(100, 112)
    call_centre_key = 1
    family_keys = (2, 3)
    new_subscriber_key = 4
    cdrs = [
        row for key in simbox_keys for row in make_cdrs(key, "MOC", 40, 40, handset=9)
    ]
    cdrs += make_cdrs(call_centre_key, "MOC", 300, 300, handset=1) + make_cdrs(
        call_centre_key, "MTC", 300, 300, handset=1
    )
    cdrs += [
        row
        for key in family_keys
        for record_type in ("MOC", "MTC", "SMSMO")
        for row in make_cdrs(key, record_type, 20, 4, 2, 3)
    ]
    cdrs += make_cdrs(new_subscriber_key, "MOC", 1, 1, handset=0)
    charges = [(key, "VOICE") for key in simbox_keys for _ in range(40)] + [
        (key, "GPRS") for key in family_keys
    ]
    schema = (
        "msisdn_key bigint, record_type string, partial_record int, msc_address string, "
        "standarized_terminating string, originating_equipment_id string"
    )
    charges_df = inline_table(
        spark, charges, "msisdn_key bigint, servicetypeenrich string"
    )

    scores = compute_bypass_scores(
        inline_table(spark, cdrs, schema), charges_df
    ).collect()

    assert len(scores) == 16 and {
        row.msisdn_key for row in scores if row.suspect
    } == set(simbox_keys)


def test_simbox_model_outperforms_heuristic_score_on_holdout_cases(spark, large_dir):
    cases_df = read_table(spark, large_dir, "simbox_cases").where(
        "verdict IN ('SIMBOX', 'CLEARED')"
    )
    holdout_df = simbox_case_model(spark, large_dir, 20251215).join(
        cases_df.where("day(closed_ts) > 15"), "msisdn_key"
    )
    rows = holdout_df.selectExpr(
        "verdict = 'SIMBOX'", "simbox_probability", "fraud_score"
    ).collect()
    model_auc, heuristic_auc = (
        area_under_roc((row[0], row[score_index]) for row in rows)
        for score_index in (1, 2)
    )
    assert model_auc > heuristic_auc > 0.75


def test_every_caller_gets_a_fraud_score(spark, any_dir):
    scores = bypass_fraud_scoring(spark, any_dir).collect()
    query = """
        SELECT msisdn_key, count(*) FROM msc_daas
        WHERE msisdn_key IS NOT NULL AND record_type = 'MOC' AND coalesce(partial_record, 0) <= 1 GROUP BY 1
    """
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        connect_duckdb(any_dir).execute(query).fetchall()
    )
    assert all(
        0 <= row[column] <= 1 for row in scores for column in [*WEIGHTS, "fraud_score"]
    )
