-- The service texts without square brackets.
SELECT row_seq, translate(COLUMNS(['service_title', 'service_desc']), '[]', '') FROM listings
