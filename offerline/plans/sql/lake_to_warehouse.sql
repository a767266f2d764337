-- The latest copy of each staged row.
-- uses: lake_copies
SELECT * EXCLUDE (file_name, line_no, load_time_text)
FROM lake_copies
QUALIFY row_number() OVER (
    PARTITION BY row_seq
    ORDER BY current_datetime DESC NULLS LAST, staged_in = 'db' DESC, file_name DESC, line_no DESC, load_time_text DESC
) = 1
