-- The warehouse after all messages were loaded as one extract.
-- uses: loaded_sales with messages_in_order as listings
SELECT * FROM loaded_sales
