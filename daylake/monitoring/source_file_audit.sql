-- Line numbers per delivered file.
WITH source_rows AS (
    SELECT 'cis_cdr' AS source_table, file_id, tbl_dt, if(line_number >= 1, line_number, NULL) AS line FROM cis_cdr
    UNION ALL SELECT 'cs6_sdp_cdr', file_id, tbl_dt, if(line_number >= 1, line_number, NULL) AS line FROM cs6_sdp_cdr
    UNION ALL SELECT 'msc_daas', file_id, tbl_dt, if(line_number >= 1, line_number, NULL) AS line FROM msc_daas
)
SELECT source_table, file_id, count(*) AS row_count, count(*) - count(line) AS unnumbered_rows,
    coalesce(max(line), 0) AS last_line, coalesce(max(line), 0) - count(DISTINCT line) AS missing_lines,
    count(line) - count(DISTINCT line) AS repeated_lines, min(tbl_dt) AS first_day, max(tbl_dt) AS last_day
FROM source_rows
WHERE file_id IS NOT NULL
GROUP BY ALL
