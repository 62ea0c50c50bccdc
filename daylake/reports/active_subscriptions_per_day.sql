-- Every subscription tried against every day, from the day before the first on.
WITH held AS (
    SELECT DISTINCT day::DATE AS active_day, product_id, msisdn_key
    FROM cis_cdr, generate_series(DATE '2025-10-28', DATE '2025-12-02', INTERVAL 1 DAY) AS days(day)
    WHERE upper(trim(status, ' ')) = 'SUCCESS' AND msisdn_key IS NOT NULL AND product_id IS NOT NULL
        AND activation_time < day + INTERVAL 1 DAY
        AND (expiry_time IS NULL OR expiry_time > greatest(activation_time, day))
)
SELECT held.active_day, held.product_id, count(*) AS subscribers, count(*) - count(earlier.msisdn_key) AS new_subscribers
FROM held
LEFT JOIN held AS earlier ON earlier.active_day = held.active_day - 1
    AND earlier.product_id = held.product_id AND earlier.msisdn_key = held.msisdn_key
WHERE held.active_day >= DATE '2025-10-29'
GROUP BY ALL
