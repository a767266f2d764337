-- The searched texts without double quotes, commas and square brackets.
SELECT row_seq, translate(COLUMNS(['seller_storetitle', 'service_desc']), '",[]', '') FROM listings
