-- Each sales text read without its commas.
-- uses: parsed_listings
SELECT row_seq, sales, sales_without_commas AS units FROM parsed_listings
