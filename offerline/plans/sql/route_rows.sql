-- The staging target of each cleaned row.
-- uses: clean_listings
SELECT row_seq, itemid, CASE WHEN row_seq & 3 < 2 THEN 'csv' ELSE 'db' END AS staged_in FROM clean_listings
