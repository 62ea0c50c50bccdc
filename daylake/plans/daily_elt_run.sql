-- What the scheduled run of 2025-12-01 07:30 publishes: its base day is 20251129.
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
), cells AS (
    SELECT 'cis_cdr' AS source_table, * FROM (
        UNPIVOT (SELECT tbl_dt AS day, count(*) AS row_count, count(COLUMNS(*)) FROM cis_cdr GROUP BY 1)
        ON COLUMNS(* EXCLUDE (day, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'cs6_sdp_cdr' AS source_table, * FROM (
        UNPIVOT (SELECT tbl_dt AS day, count(*) AS row_count, count(COLUMNS(*)) FROM cs6_sdp_cdr GROUP BY 1)
        ON COLUMNS(* EXCLUDE (day, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'msc_daas' AS source_table, * FROM (
        UNPIVOT (SELECT tbl_dt AS day, count(*) AS row_count, count(COLUMNS(*)) FROM msc_daas GROUP BY 1)
        ON COLUMNS(* EXCLUDE (day, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'dpi_cdr' AS source_table, * FROM (
        UNPIVOT (SELECT tbl_dt AS day, count(*) AS row_count, count(COLUMNS(*)) FROM dpi_cdr GROUP BY 1)
        ON COLUMNS(* EXCLUDE (day, row_count)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'cs6_ccn_cdr' AS source_table, * FROM (
        UNPIVOT (SELECT tbl_dt AS day, count(*) AS row_count, count(COLUMNS(*)) FROM cs6_ccn_cdr GROUP BY 1)
        ON COLUMNS(* EXCLUDE (day, row_count)) INTO NAME column_name VALUE filled)
)
SELECT table_name AS feed, day AS tbl_dt, row_count, count(*)::INT AS column_count, sum(filled)::BIGINT AS filled_cells
FROM feed_config AS config
JOIN cells ON source_table = hive_table_name
WHERE lower(trim(is_active)) = 'true' AND columns_json IS NOT NULL
    AND day BETWEEN if(elt_type = 'reflection', 20251101, 20251127) AND 20251129
    AND (lower(trim(all_columns)) IN ('true', '1', 'yes', 'y') OR EXISTS (
        FROM displayed WHERE displayed.table_name = config.table_name AND displayed.column_name = cells.column_name))
GROUP BY ALL
