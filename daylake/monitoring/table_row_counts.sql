-- Rows and the range of days of each table.
SELECT 'cis_cdr' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows,
    min(tbl_dt) AS first_day, max(tbl_dt) AS last_day FROM cis_cdr
UNION ALL
SELECT 'cs6_sdp_cdr', count(*), count(*) > 0, min(tbl_dt), max(tbl_dt) FROM cs6_sdp_cdr
UNION ALL
SELECT 'msc_daas', count(*), count(*) > 0, min(tbl_dt), max(tbl_dt) FROM msc_daas
UNION ALL
SELECT 'dpi_cdr', count(*), count(*) > 0, min(tbl_dt), max(tbl_dt) FROM dpi_cdr
UNION ALL
SELECT 'cs6_ccn_cdr', count(*), count(*) > 0, min(tbl_dt), max(tbl_dt) FROM cs6_ccn_cdr
UNION ALL
SELECT 'reflection_registry', count(*), count(*) > 0, NULL, NULL FROM reflection_registry
