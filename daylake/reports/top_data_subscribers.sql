-- The ten heaviest subscribers of each day.
WITH totals AS (
    SELECT tbl_dt, msisdn_key, sum(greatest(trafficdown, 0) + greatest(trafficup, 0))::BIGINT AS total_bytes,
        sum(total_bytes) OVER (PARTITION BY tbl_dt) AS day_bytes
    FROM dpi_cdr GROUP BY tbl_dt, msisdn_key
)
SELECT tbl_dt, row_number() OVER (PARTITION BY tbl_dt ORDER BY total_bytes DESC, msisdn_key)::INT AS position,
    msisdn_key, total_bytes, total_bytes / nullif(day_bytes, 0) AS day_share
FROM totals
WHERE msisdn_key IS NOT NULL
QUALIFY position <= 10
