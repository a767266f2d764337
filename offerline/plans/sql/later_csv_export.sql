-- The cleaned export of the CSV extract.
-- uses: csv_export with read_listing_csv as listings
SELECT * FROM csv_export
