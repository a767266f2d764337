-- The warehouse after the CSV extract was loaded.
-- uses: loaded_sales with read_listing_csv as listings
SELECT * FROM loaded_sales
