-- The days between each stored day and the next.
WITH stored AS (
    SELECT DISTINCT table_schema, try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d')::DATE AS day
    FROM catalog_objects
    WHERE table_type = 'TABLE' AND starts_with(table_schema, 'store.core.') AND day >= DATE '0001-01-01'
), steps AS (
    SELECT table_schema, day, lead(day) OVER (PARTITION BY table_schema ORDER BY day) AS next_day FROM stored
)
SELECT table_schema, strftime(day + 1, '%Y%m%d')::INT AS gap_start, strftime(next_day - 1, '%Y%m%d')::INT AS gap_end,
    (next_day - day - 1)::INT AS missing_days
FROM steps
WHERE next_day > day + 1
