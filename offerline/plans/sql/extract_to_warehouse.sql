-- The first extract and the later rows of the second, after their trips through the export and the staging targets.
-- uses: csv_export, later_csv_export
WITH staged AS (
    SELECT *, TIMESTAMP '2025-04-28 22:00:00' AS current_datetime FROM csv_export
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-04-29 22:00:00' AS current_datetime FROM later_csv_export
    WHERE row_seq > ALL (SELECT row_seq FROM csv_export)
)
SELECT
    *,
    CASE WHEN row_seq & 3 < 2 THEN 'csv' ELSE 'db' END AS staged_in,
    row_seq IN (SELECT row_seq FROM later_csv_export) AS in_export
FROM staged
