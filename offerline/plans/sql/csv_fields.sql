-- The well-formed CSV records of 32 fields, each field read as text, as a number and as a flag.
SELECT
    * EXCLUDE (line_text),
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS texts,
    list_transform(
        texts,
        lambda field: CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE))
            THEN TRY_CAST(field AS DOUBLE)
        END
    ) AS numbers,
    list_transform(texts, lambda field: CASE lower(field) WHEN 'true' THEN true WHEN 'false' THEN false END) AS flags
FROM listing_csv
WHERE line_no > 0 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){32}')
