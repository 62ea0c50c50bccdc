-- States from the full lineage, levels from walking every chain of sound views.
WITH RECURSIVE objects AS (
    SELECT table_schema || '.' || table_name AS path, table_type, reads_from FROM catalog_objects
), edges AS (
    SELECT DISTINCT path AS src, unnest(list_distinct(reads_from)) AS dst FROM objects WHERE table_type = 'VIEW'
), reached(src, dst, depth) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT reached.src, edges.dst, depth + 1
    FROM reached JOIN edges ON reached.dst = edges.src
    WHERE NOT EXISTS (FROM recurring.reached AS known WHERE known.src = reached.src AND known.dst = edges.dst)
), states AS (
    SELECT path, CASE
        WHEN path IN (SELECT src FROM reached WHERE dst IN (SELECT src FROM reached WHERE src = dst)) THEN 'cyclic'
        WHEN path IN (SELECT src FROM reached WHERE dst NOT IN (SELECT path FROM objects)) THEN 'broken'
        ELSE 'ok' END AS state
    FROM objects WHERE table_type = 'VIEW'
), levels(path, level) AS (
    SELECT path, 1 FROM states WHERE state = 'ok'
    UNION
    SELECT src, level + 1 FROM levels JOIN edges ON dst = levels.path JOIN states ON states.path = src AND state = 'ok'
)
SELECT path AS view_path, state, max(level) AS level
FROM states LEFT JOIN levels USING (path)
GROUP BY ALL
