-- The second hundred of the jobs, newest first.
SELECT job_id, row_number() OVER (ORDER BY submitted_ts DESC, job_id DESC) AS position,
    submitted_ts, query_type, queried_datasets, status
FROM jobs_recent
QUALIFY position BETWEEN 101 AND 200
