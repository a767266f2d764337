-- Each sales text read strictly.
-- uses: parsed_listings
SELECT row_seq, sales, sales_as_written AS units FROM parsed_listings
