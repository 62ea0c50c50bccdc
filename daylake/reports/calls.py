"""Voice call reports: reassemble switch call records and reconcile them with charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from daylake.feeds import CHARGING, SUBSCRIBER_KEY, SWITCH_CALLS
from daylake.functions.measures import clamp_non_negative
from daylake.operators.latest import keep_max_per_key
from daylake.operators.sequence import anti_join_within_tolerance
from daylake.sources.tables import read_table, read_tables

VOICE_SERVICES = ("VOICE", "VoLTE")


def is_outgoing() -> Column:
    return col("record_type") == "MOC"


def segment_number() -> Column:
    """Return the 1-based segment number. The switch splits long calls; an unsplit call counts as segment 1."""
    return greatest("partial_record", lit(1))


def reassemble_calls(call_records: DataFrame) -> DataFrame:
    """Reassemble outgoing calls from the latest version of each segment and count missing segments."""
    call_keys = ["msc_address", "call_reference_number"]
    segment_versions = (
        call_records.filter(is_outgoing())
        .dropna(subset=call_keys)
        .select(
            *call_keys,
            segment_number().alias("piece"),
            "processed_timestamp",
            "duration",
            "event_timestamp_enrich",
        )
    )
    latest_segments = keep_max_per_key(
        segment_versions, [*call_keys, "piece"], ["processed_timestamp"]
    )
    return latest_segments.groupBy(*call_keys).agg(
        F.min("event_timestamp_enrich").alias("start_ts"),
        F.sum(clamp_non_negative("duration")).alias("total_seconds"),
        count("*").cast("int").alias("pieces"),
        (F.max("piece") - count("*")).cast("int").alias("missing_pieces"),
    )


def find_uncharged_calls(
    call_records: DataFrame, charges: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return answered outgoing calls with no voice charge for the same caller and callee within `tolerance_seconds`."""
    join_keys = [SUBSCRIBER_KEY, "called_number"]
    answered_calls = (
        call_records.filter(
            is_outgoing() & (col("call_status") == "ANSWERED") & (segment_number() == 1)
        )
        .withColumnsRenamed(
            {
                "standarized_terminating": "called_number",
                "event_timestamp_enrich": "start_ts",
            }
        )
        .dropna(subset=[*join_keys, "start_ts"])
        .groupBy(*join_keys, "start_ts")
        .agg(F.max("duration").alias("call_seconds"))
    )
    voice_charges = charges.filter(
        col("servicetypeenrich").isin(*VOICE_SERVICES)
    ).withColumnsRenamed(
        {"otherpartymsisdn": "called_number", "original_timestamp_enrich": "start_ts"}
    )
    return anti_join_within_tolerance(
        answered_calls, voice_charges, join_keys, "start_ts", tolerance_seconds
    )


def long_call_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all outgoing calls from their partial records."""
    return reassemble_calls(read_table(spark, data_dir, SWITCH_CALLS))


def unbilled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls recorded by the switch that have no matching charging record."""
    return find_uncharged_calls(
        *read_tables(spark, data_dir, [SWITCH_CALLS, CHARGING]).values()
    )
