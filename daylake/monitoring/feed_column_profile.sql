-- The non-null cells of the adjustment feed, column by column.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM cs6_sdp_cdr) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, ordinal_position::INT AS position, (SELECT count(*) FROM cs6_sdp_cdr) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN data_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM information_schema.columns LEFT JOIN cells USING (column_name)
WHERE table_name = 'cs6_sdp_cdr'
GROUP BY column_name, ordinal_position, data_type
