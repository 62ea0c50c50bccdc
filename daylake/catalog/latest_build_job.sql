-- Every dataset tried against every build job.
SELECT dataset_name, job_id, submitted_ts, count(job_id) OVER (PARTITION BY dataset_name) AS matching_jobs
FROM (SELECT DISTINCT dataset_name FROM reflection_registry)
LEFT JOIN jobs_recent ON query_type = 'ACCELERATOR_CREATE' AND contains(queried_datasets, dataset_name)
QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY submitted_ts DESC, job_id DESC) = 1
