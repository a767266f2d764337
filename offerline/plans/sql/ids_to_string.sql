-- The staging table's integer ids as text.
SELECT row_seq, itemid::VARCHAR AS itemid, seller_storeid::VARCHAR AS seller_storeid FROM staging_rows
