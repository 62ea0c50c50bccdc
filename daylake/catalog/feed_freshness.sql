-- Each feed's stored days against the lookback 20251130 through 20251202.
WITH stored AS (
    SELECT table_schema, try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d')::DATE AS day
    FROM catalog_objects
    WHERE table_type = 'TABLE' AND starts_with(table_schema, 'store.core.') AND day >= DATE '0001-01-01'
    UNION ALL
    SELECT s3_folder_name, NULL FROM feed_config
    WHERE lower(trim(is_active)) IN ('true', '1', 'yes', 'y') AND elt_type IS DISTINCT FROM 'reflection'
)
SELECT table_schema, strftime(max(day), '%Y%m%d')::INT AS newest_day,
    CASE WHEN count(day) > 0 THEN greatest(DATE '2025-12-02' - max(day), 0) END::INT AS days_behind,
    (3 - count(DISTINCT day) FILTER (day BETWEEN DATE '2025-11-30' AND DATE '2025-12-02'))::INT AS due_days,
    CASE WHEN count(day) > 0 THEN greatest(DATE '2025-11-29' - max(day), 0) END::INT AS unreachable_days
FROM stored
GROUP BY table_schema
