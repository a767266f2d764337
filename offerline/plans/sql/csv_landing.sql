-- The stamped listings after a trip through CSV.
-- uses: csv_export
SELECT *, '2025-04-28 22:00:00' AS current_datetime FROM csv_export
