-- The views that rest on an object that the cleanup of 20251202 drops.
WITH RECURSIVE objects AS (
    SELECT table_schema || '.' || table_name AS path, lower(table_schema) AS place, lower(table_name[:-10]) AS prefix,
        DATE '2025-12-02' - try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d')::DATE AS age,
        table_type, reads_from
    FROM catalog_objects
), dropped AS (
    SELECT path, right(path, 8)::INT AS day
    FROM objects
    LEFT JOIN feed_config ON if(table_type = 'TABLE', lower(s3_folder_name) = place, lower(ref_view_name) = prefix)
    WHERE if(table_type = 'TABLE', starts_with(place, 'store.core.'), place = 'refs.core')
        AND NOT regexp_matches(prefix, '_[0-9]{8}$') AND age < coalesce(days_back_lookup, 17)
        AND age >= if(table_type = 'TABLE', coalesce(s3_keep_days, 10), coalesce(ref_keep_days, 2))
), edges AS (
    SELECT path AS src, place, unnest(list_distinct(reads_from)) AS dst FROM objects WHERE table_type = 'VIEW'
), resting(src, lost, day, breaks) AS (
    SELECT src, dst, day, place <> 'semantic.core' FROM edges JOIN dropped ON dst = path
    UNION
    SELECT edges.src, lost, day, breaks FROM resting JOIN edges ON edges.dst = resting.src
)
SELECT src AS view_path, if(bool_or(breaks), 'breaks', 'shrinks') AS effect, count(DISTINCT lost) AS lost_objects,
    min(day) AS first_lost_day, max(day) AS last_lost_day
FROM resting
WHERE src NOT IN (SELECT path FROM dropped)
GROUP BY src
