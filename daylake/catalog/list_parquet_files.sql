-- Parquet files per landing folder.
SELECT table_schema AS folder, table_name AS file_name, count(*) OVER (PARTITION BY table_schema) AS files_in_folder
FROM catalog_objects
WHERE starts_with(table_schema, 'store.landing.') AND ends_with(table_name, '.parquet')
