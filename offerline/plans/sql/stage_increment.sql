-- The staged listings after the saved cursor.
-- uses: staged_listings
SELECT * FROM staged_listings
WHERE row_seq > ALL (SELECT last_seq FROM load_marks WHERE job_name = 'stage_increment')
