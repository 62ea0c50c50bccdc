-- Rows by the days from their event to the day that they are filed under.
WITH source_rows AS (
    SELECT 'cis_cdr' AS source_table, tbl_dt, date_key FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', tbl_dt, date_key FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', tbl_dt, date_key FROM msc_daas
    UNION ALL SELECT 'dpi_cdr', tbl_dt, date_key FROM dpi_cdr
), offsets AS (
    SELECT source_table,
        (strptime(tbl_dt::VARCHAR, '%Y%m%d')::DATE - try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE)::INT AS days_after,
        cume_dist() OVER (PARTITION BY source_table, days_after IS NULL ORDER BY days_after) AS share
    FROM source_rows
)
SELECT source_table, days_after, count(*) AS row_count, if(days_after IS NULL, NULL, max(share)) AS share_so_far
FROM offsets
GROUP BY source_table, days_after
