-- The day tables left after the listed days were loaded in turn, each expiring older ones.
WITH RECURSIVE run(step, day) AS (
    VALUES (1, DATE '2025-11-03'), (2, DATE '2025-11-05'), (3, DATE '2025-11-15'),
        (4, DATE '2025-11-24'), (5, DATE '2025-11-05'), (6, DATE '2025-11-15')
), stores(table_name, step, stored) AS (
    SELECT table_name, 0, []::DATE[]
    FROM feed_config
    WHERE lower(table_name) IN ('dpi_cdr', 'cs6_ccn_cdr', 'msc_cdrs', 'cis_cdr', 'cs18_vas_shortcode', 'dpi_cdr_lite')
        AND elt_type IS DISTINCT FROM 'reflection' AND columns_json IS NOT NULL
        AND lower(trim(is_active)) IN ('true', '1', 'yes', 'y')
    UNION ALL
    SELECT table_name, run.step, CASE WHEN list_contains(stored, day) THEN stored ELSE list_filter(
        list_append(stored, day), lambda kept: day - kept < s3_keep_days OR day - kept >= days_back_lookup) END
    FROM stores JOIN feed_config USING (table_name) JOIN run ON run.step = stores.step + 1
), remaining AS (
    SELECT table_name, strftime(unnest(stored), '%Y%m%d')::INT AS tbl_dt FROM stores WHERE step = 6
), source_rows AS (
    SELECT 'cis_cdr' AS source_table, tbl_dt FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', tbl_dt FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', tbl_dt FROM msc_daas
    UNION ALL SELECT 'dpi_cdr', tbl_dt FROM dpi_cdr
    UNION ALL SELECT 'cs6_ccn_cdr', tbl_dt FROM cs6_ccn_cdr
)
SELECT table_name AS feed, tbl_dt, s3_table_name || '_' || tbl_dt AS day_table,
    (SELECT count(*) FROM source_rows WHERE source_table = hive_table_name AND tbl_dt = remaining.tbl_dt) AS row_count
FROM remaining JOIN feed_config USING (table_name)
