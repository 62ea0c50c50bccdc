"""Reports whose only required input is a data directory."""

from daylake.catalog import jobs, lineage, objects, registry
from daylake.models import failures, forecast, fraud, inactivity, segments
from daylake.monitoring import arrival, columns, volume
from daylake.reports import (
    balances,
    calls,
    products,
    revenue,
    subscribers,
    trips,
    usage,
)

REPORTS = {
    report.__name__: report
    for report in (
        objects.list_day_tables,
        objects.list_parquet_files,
        objects.missing_day_tables,
        objects.feed_freshness,
        objects.object_exists_check,
        objects.retention_plan,
        registry.copy_status_lookup,
        registry.pending_materializations,
        registry.unused_copy_report,
        jobs.latest_build_job,
        jobs.job_history_summary,
        jobs.result_page,
        lineage.view_lineage_closure,
        lineage.view_rebuild_order,
        lineage.cleanup_impact,
        volume.table_row_counts,
        volume.feed_volume_alerts,
        volume.approx_heavy_subscribers,
        arrival.lookback_coverage,
        arrival.approx_arrival_delay_quantiles,
        arrival.source_file_audit,
        arrival.filing_day_offsets,
        columns.feed_column_profile,
        columns.normalize_day_text,
        usage.data_usage_rollup,
        usage.top_data_subscribers,
        revenue.charging_revenue_month_to_date,
        revenue.vas_shortcode_summary,
        products.product_subscription_outcomes,
        products.active_subscriptions_per_day,
        calls.long_call_assembly,
        calls.unbilled_calls,
        balances.balance_continuity_breaks,
        trips.trip_daily_summary,
        subscribers.subscriber_daily_summary,
        subscribers.approx_active_subscribers,
        subscribers.shared_device_groups,
        forecast.hourly_volume_forecast,
        failures.subscription_failure_model,
        inactivity.subscriber_inactivity_model,
        segments.subscriber_usage_segments,
        fraud.bypass_fraud_scoring,
        fraud.simbox_case_model,
    )
}
