-- The newest entry of each copy name.
SELECT reflection_name, reflection_id, nullif(upper(status), '') AS status,
    CASE WHEN upper(status) IN ('ACTIVE', 'CAN_ACCELERATE', 'OK') THEN 'ready'
        WHEN upper(status) IN ('FAILED', 'INVALID', 'DEPRECATED') THEN 'failed'
        ELSE 'waiting' END AS state,
    count(*) OVER (PARTITION BY reflection_name) AS entries
FROM reflection_registry
QUALIFY row_number() OVER (PARTITION BY reflection_name ORDER BY created_ts DESC NULLS LAST, reflection_id DESC) = 1
