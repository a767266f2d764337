-- The staging table's rows after the saved cursor.
-- uses: typed_staging_rows
SELECT * EXCLUDE (load_time_text) FROM typed_staging_rows
WHERE row_seq > ALL (SELECT last_seq FROM load_marks WHERE job_name = 'db_to_lake')
