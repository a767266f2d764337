-- Each sales text read by its digits.
-- uses: parsed_listings
SELECT row_seq, sales, sales_from_digits AS units FROM parsed_listings
