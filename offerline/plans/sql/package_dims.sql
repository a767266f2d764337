-- The measures in each package text.
-- uses: parsed_listings
SELECT row_seq, packagedetail, package_weight, package_length, package_height, package_width FROM parsed_listings
