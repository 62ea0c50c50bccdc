-- Day and range views all of whose registry entries, if any, have failed.
SELECT table_schema || '.' || table_name AS view_path, 'rfl_' || lower(table_name) AS copy_name,
    if(count(reflection_id) = 0, 'missing', 'failed') AS reason, count(reflection_id) AS entries
FROM catalog_objects
LEFT JOIN reflection_registry ON reflection_name = 'rfl_' || lower(table_name)
WHERE table_type = 'VIEW' AND lower(table_schema) = 'refs.core' AND regexp_matches(table_name, '_[0-9]{8}$')
GROUP BY table_schema, table_name
HAVING count(reflection_id) = count(*) FILTER (upper(status) IN ('FAILED', 'INVALID', 'DEPRECATED'))
