"""Built-in metadata and default settings for the five call detail record (CDR) feeds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from daylake.config import Feed, Retention
from daylake.functions.measures import filled_cells

SUBSCRIPTIONS = "cis_cdr"
ADJUSTMENTS = "cs6_sdp_cdr"
SWITCH_CALLS = "msc_daas"
DATA_USAGE = "dpi_cdr"
CHARGING = "cs6_ccn_cdr"
FEED_TABLES = (SUBSCRIPTIONS, ADJUSTMENTS, SWITCH_CALLS, DATA_USAGE, CHARGING)

SUBSCRIBER_KEY = "msisdn_key"

# Service type partitions to load from the charging source.
CHARGED_SERVICES = ("VoLTE", "VOICE", "VAS", "SMS", "GPRS")

# Default date range for reports.
FIRST_DAY, LAST_DAY = 20251029, 20251202

# Source columns excluded from the display columns.
HIDDEN_COLUMNS = {
    SUBSCRIPTIONS: ("raw_record",),
    ADJUSTMENTS: ("raw_record",),
    SWITCH_CALLS: ("raw_record",),
    DATA_USAGE: ("file_id", "processed_timestamp"),
    CHARGING: ("servicetypeenrich",),
}

# Per-feed overrides of the base defaults.
DEFAULT_FEED_SETTINGS: dict[str, dict[str, Any]] = {
    SUBSCRIPTIONS: {"month_copy": True},
    ADJUSTMENTS: {"all_columns": True},
    SWITCH_CALLS: {
        "name": "msc_cdrs",
        "view_prefix": "msc_cdrs",
        "table_prefix": "msc_cdrs",
    },
    DATA_USAGE: {"retention": Retention(table_days=15, lookback=10)},
    CHARGING: {"table_prefix": "cs6_ccn_cdr_cst"},
}

# Columns of the wide feeds used in job logic. All others are pass-through columns.
MAIN_COLUMNS = {
    SUBSCRIPTIONS: """
        msisdn dt transaction_date_time channel_name product_id product_name product_type
        product_subtype action activation_time expiry_time charging_amount charging_node status
        failure_reason file_name file_offset loaded_date file_mod_date msisdn_key date_key
        event_timestamp_enrich original_timestamp_enrich msg_unique_id_enrich base_file_name path
        line_number file_id processed_timestamp ltz_event_timestamp_enrich tbl_dt
    """.split(),
    ADJUSTMENTS: """
        subscribercreateddeleted file_name file_offset loaded_date file_mod_date date_key msisdn_key
        event_timestamp_enrich original_timestamp_enrich msg_unique_id_enrich base_file_name path
        line_number file_id processed_timestamp ltz_event_timestamp_enrich ma_balancebefore_enrich
        ma_balanceafter_enrich ma_change_enrich adjustment_type_enrich raw_record tbl_dt
    """.split(),
    SWITCH_CALLS: """
        record_type call_status duration originating_equipment_id partial_record msc_address
        call_reference_number file_name file_offset loaded_date file_mod_date msisdn_key date_key
        event_timestamp_enrich original_timestamp_enrich standarized_originating
        standarized_terminating msg_unique_id_enrich base_file_name path line_number file_id
        processed_timestamp ltz_event_timestamp_enrich tbl_dt
    """.split(),
}


def display_columns(table: str, source_columns: Iterable[str]) -> tuple[str, ...]:
    return tuple(name for name in source_columns if name not in HIDDEN_COLUMNS[table])


def build_default_feed(
    table: str, source_columns: Iterable[str], **overrides: Any
) -> Feed:
    """Build the feed for `table` from its default settings and any `overrides`."""
    base_feed = Feed(table, table, table, table, display_columns(table, source_columns))
    return replace(base_feed, **DEFAULT_FEED_SETTINGS[table] | overrides)


def digest(table: str, df: DataFrame) -> DataFrame:
    """Select a wide feed's main columns and each row's non-null count across all columns."""
    return df.select(
        *MAIN_COLUMNS[table], filled_cells(df.columns).alias("filled_cells")
    )
