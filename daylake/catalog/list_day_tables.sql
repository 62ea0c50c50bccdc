-- Day tables numbered by name within their schema.
SELECT table_schema, table_name, row_number() OVER (PARTITION BY table_schema ORDER BY table_name)::INT AS position,
    try_cast(regexp_extract(table_name, '_([0-9]{8})$', 1) AS INT) AS tbl_dt,
    min(tbl_dt) OVER (PARTITION BY table_schema) AS oldest_day
FROM catalog_objects
WHERE table_type = 'TABLE' AND starts_with(table_schema, 'store.core.')
