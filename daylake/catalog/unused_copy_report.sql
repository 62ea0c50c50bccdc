-- Each registry entry with the jobs that read its view.
WITH reads AS (
    SELECT DISTINCT job_id, submitted_ts,
        trim(unnest(string_split(replace(replace(queried_datasets, '[', ''), ']', ''), ',')), ' ') AS dataset_name
    FROM jobs_recent
    WHERE query_type IN ('REST', 'UI_RUN', 'JDBC', 'ODBC')
)
SELECT reflection_id, dataset_name, size_bytes, count(job_id) AS read_jobs, max(submitted_ts) AS last_read_ts,
    CASE WHEN dataset_name NOT IN (SELECT table_schema || '.' || table_name FROM catalog_objects) THEN 'orphan'
        WHEN count(job_id) = 0 THEN 'unused'
        ELSE 'used' END AS verdict
FROM reflection_registry LEFT JOIN reads USING (dataset_name)
GROUP BY reflection_id, dataset_name, size_bytes
