-- Each day's rows against the median of the seven days before.
WITH source_rows AS (
    SELECT 'cis_cdr' AS source_table, tbl_dt FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', tbl_dt FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', tbl_dt FROM msc_daas
    UNION ALL SELECT 'dpi_cdr', tbl_dt FROM dpi_cdr
    UNION ALL SELECT 'cs6_ccn_cdr', tbl_dt FROM cs6_ccn_cdr
), calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT AS tbl_dt
    FROM generate_series(DATE '2025-10-29', DATE '2025-12-02', INTERVAL 1 DAY) AS days(day)
), volumes AS (
    SELECT name AS source_table, tbl_dt,
        (SELECT count(*) FROM source_rows WHERE source_table = name AND tbl_dt = calendar.tbl_dt) AS row_count
    FROM calendar, unnest(['cis_cdr', 'cs6_sdp_cdr', 'msc_daas', 'dpi_cdr', 'cs6_ccn_cdr']) AS feeds(name)
), compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN (median(row_count) OVER week)::BIGINT END AS baseline
    FROM volumes
    WINDOW week AS (PARTITION BY source_table ORDER BY tbl_dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < baseline / 2 THEN 'low'
    WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS alert
FROM compared
