-- The rows of each file's last delivery, and those of no known delivery.
WITH kept AS (
    SELECT base_file_name, file_id
    FROM cs6_ccn_cdr
    WHERE base_file_name IS NOT NULL AND file_id IS NOT NULL
    GROUP BY base_file_name, file_id
    QUALIFY row_number() OVER (
        PARTITION BY base_file_name ORDER BY max(processed_timestamp) DESC NULLS LAST, file_id DESC) = 1
)
SELECT * EXCLUDE (servicetypeenrich)
FROM cs6_ccn_cdr AS charges
WHERE base_file_name IS NULL OR file_id IS NULL
    OR EXISTS (FROM kept WHERE kept.base_file_name = charges.base_file_name AND kept.file_id = charges.file_id)
