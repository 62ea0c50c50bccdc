-- Jobs and run times per day and type.
WITH timed AS (
    SELECT *, CASE WHEN final_state_ts >= submitted_ts
        THEN (epoch_us(final_state_ts) - epoch_us(submitted_ts)) // 1000000 END AS seconds
    FROM jobs_recent
)
SELECT submitted_ts::DATE AS submit_day, query_type, count(*) AS jobs,
    count(*) FILTER (status IN ('FAILED', 'CANCELED')) AS failed_jobs, count(*) FILTER (seconds > 7200) AS overdue_jobs,
    median(seconds)::DOUBLE AS median_seconds, max(seconds) AS max_seconds
FROM timed
GROUP BY ALL
