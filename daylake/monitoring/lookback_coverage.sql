-- Arrivals against 08:00 one day and three days after the row's day.
WITH source_rows AS (
    SELECT 'cis_cdr' AS source_table, tbl_dt, processed_timestamp FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', tbl_dt, processed_timestamp FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', tbl_dt, processed_timestamp FROM msc_daas
    UNION ALL SELECT 'dpi_cdr', tbl_dt, processed_timestamp FROM dpi_cdr
    UNION ALL SELECT 'cs6_ccn_cdr', tbl_dt, processed_timestamp FROM cs6_ccn_cdr
), timed AS (
    SELECT *, strptime(tbl_dt::VARCHAR, '%Y%m%d') + INTERVAL 32 HOUR AS first_load, first_load + INTERVAL 2 DAY AS last_check
    FROM source_rows
)
SELECT source_table, tbl_dt, count(*) AS row_count,
    count(*) FILTER (processed_timestamp < first_load) AS on_time_rows,
    count(*) FILTER (processed_timestamp >= first_load AND processed_timestamp < last_check) AS recoverable_rows,
    count(*) FILTER (processed_timestamp >= last_check) AS missed_rows,
    count(*) FILTER (processed_timestamp IS NULL) AS unknown_rows
FROM timed
GROUP BY ALL
