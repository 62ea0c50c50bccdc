-- The first reason not to build each feed's copy of each day of November, or the rows built.
WITH entries AS (
    SELECT table_name, unnest(json_extract(coalesce(
        json_extract(columns_json, '$."' || table_name || '".columns'),
        json_extract(columns_json, '$.columns'),
        columns_json::JSON
    ), '$[*]')) AS entry
    FROM feed_config
), displayed AS (
    SELECT table_name, coalesce(json_extract_string(entry, '$.name'), json_extract_string(entry, '$')) AS column_name
    FROM entries
    WHERE json_type(entry) = 'VARCHAR' OR lower(trim(json_extract_string(entry, '$.display'))) IN ('true', '1', 'yes', 'y')
), source_rows AS (
    SELECT 'cis_cdr' AS source_table, tbl_dt FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', tbl_dt FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', tbl_dt FROM msc_daas
    UNION ALL SELECT 'dpi_cdr', tbl_dt FROM dpi_cdr
    UNION ALL SELECT 'cs6_ccn_cdr', tbl_dt FROM cs6_ccn_cdr
), november AS (
    SELECT strftime(day, '%Y%m%d')::INT AS tbl_dt
    FROM generate_series(DATE '2025-11-01', DATE '2025-11-30', INTERVAL 1 DAY) AS days(day)
), outcomes AS (
    SELECT config.table_name AS feed, tbl_dt, 'rfl_' || config.table_name || '_' || tbl_dt AS copy_name, hive_table_name,
        CASE
            WHEN NOT coalesce(lower(trim(is_active)) IN ('true', '1', 'yes', 'y'), false) THEN 'inactive'
            WHEN config.table_name NOT IN (SELECT table_name FROM displayed) THEN 'no_columns'
            WHEN NOT EXISTS (
                FROM catalog_objects AS listed
                WHERE table_type = 'VIEW' AND upper(table_schema) = upper(ref_schema_name)
                    AND upper(listed.table_name) = upper(config.table_name || '_' || tbl_dt)) THEN 'no_view'
            WHEN 'rfl_' || config.table_name || '_' || tbl_dt IN (SELECT reflection_name FROM reflection_registry)
                THEN 'exists'
            WHEN EXISTS (
                FROM displayed
                WHERE displayed.table_name = config.table_name AND hive_table_name || '.' || column_name NOT IN (
                    SELECT table_name || '.' || column_name FROM information_schema.columns)) THEN 'failed'
            ELSE 'created'
        END AS outcome
    FROM feed_config AS config, november
)
SELECT feed, tbl_dt, copy_name, outcome, CASE WHEN outcome = 'created' THEN (
    SELECT count(*) FROM source_rows WHERE source_table = hive_table_name AND tbl_dt = outcomes.tbl_dt) END AS row_count
FROM outcomes
