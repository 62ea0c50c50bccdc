-- One existence test per object, feed and day.
WITH calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT AS tbl_dt
    FROM generate_series(DATE '2025-10-29', DATE '2025-12-02', INTERVAL 1 DAY) AS days(day)
)
SELECT config.table_name AS feed, tbl_dt,
    EXISTS (FROM catalog_objects WHERE table_type = 'VIEW' AND table_schema = ref_schema_name
        AND table_name = ref_view_name || '_' || tbl_dt) AS view_exists,
    EXISTS (FROM catalog_objects WHERE table_type = 'VIEW' AND upper(table_schema) = upper(ref_schema_name)
        AND upper(table_name) = upper(ref_view_name || '_' || tbl_dt)) AS view_exists_any_case,
    EXISTS (FROM catalog_objects WHERE table_type = 'TABLE' AND table_schema = s3_folder_name
        AND table_name = s3_table_name || '_' || tbl_dt) AS table_exists,
    EXISTS (FROM reflection_registry WHERE reflection_name = 'rfl_' || ref_view_name || '_' || tbl_dt) AS copy_exists
FROM feed_config AS config, calendar
