-- Each day object's age on 20251202 against its feed's keep time and lookback.
WITH objects AS (
    SELECT table_schema, table_name, table_type, table_name[:-10] AS prefix,
        try_strptime(regexp_extract(table_name, '_([0-9]{8})$', 1), '%Y%m%d')::DATE AS day
    FROM catalog_objects
    WHERE if(table_type = 'TABLE', starts_with(lower(table_schema), 'store.core.'), lower(table_schema) = 'refs.core')
)
SELECT table_schema, objects.table_name, strftime(day, '%Y%m%d')::INT AS tbl_dt,
    (DATE '2025-12-02' - day)::INT AS age_days,
    if(table_type = 'TABLE', coalesce(s3_keep_days, 10), coalesce(ref_keep_days, 2)) AS keep_days,
    CASE WHEN age_days < keep_days THEN 'keep'
        WHEN age_days < coalesce(days_back_lookup, 17) THEN 'drop'
        ELSE 'stranded' END AS action
FROM objects
LEFT JOIN feed_config
    ON if(table_type = 'TABLE', lower(s3_folder_name) = lower(table_schema), lower(ref_view_name) = lower(prefix))
WHERE day >= DATE '0001-01-01' AND NOT regexp_matches(prefix, '_[0-9]{8}$')
