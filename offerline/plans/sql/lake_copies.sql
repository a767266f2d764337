-- Every copy of every staged row.
-- uses: csv_to_lake, typed_staging_rows
SELECT 'csv' AS staged_in, * FROM csv_to_lake
UNION ALL BY NAME
SELECT 'db' AS staged_in, * FROM typed_staging_rows
