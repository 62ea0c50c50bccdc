-- A breadth-first search from every view.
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
)
SELECT src AS view_path, dst AS upstream_path, depth, coalesce(table_type, 'MISSING') AS upstream_type
FROM reached LEFT JOIN objects ON path = dst
