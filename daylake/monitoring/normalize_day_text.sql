-- The lenient and the strict reading of each spelling of a day.
WITH spellings AS (
    SELECT dt, count(*) AS row_count, trim(dt, ' ') AS trimmed, replace(trim(dt, ' '), '-', '') AS digits
    FROM cis_cdr GROUP BY dt
)
SELECT dt, row_count, CASE WHEN regexp_full_match(digits, '[0-9]{8}') THEN digits::INT END AS day_key,
    CASE WHEN regexp_full_match(trimmed, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND digits >= '0001'
        THEN try_strptime(digits, '%Y%m%d')::DATE END AS day_date,
    (year(day_date) * 100 + month(day_date))::INT AS month_key
FROM spellings
