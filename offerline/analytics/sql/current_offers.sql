-- Each item's latest cleaned listing, with its category, images and properties.
-- uses: clean_listings
SELECT cleaned.*, catid, images, properties_list
FROM clean_listings AS cleaned JOIN listings USING (row_seq)
WHERE row_seq IN (SELECT max(row_seq) FROM clean_listings WHERE itemid IS NOT NULL GROUP BY itemid)
