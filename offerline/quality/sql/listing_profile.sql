-- Missing, empty and distinct values, skew and length of each listing field.
WITH cells AS (
    FROM (
        SELECT {'type': typeof(COLUMNS(* EXCLUDE row_seq)), 'text': COLUMNS(* EXCLUDE row_seq)::VARCHAR}
        FROM listings
    )
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT
        column_name, cell.type = 'VARCHAR' AS is_text,
        CASE WHEN cell.type = 'DOUBLE' THEN nullif((TRY_CAST(cell.text AS DOUBLE) + 0)::VARCHAR, 'nan')
            ELSE cell.text
        END AS content,
        count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n)::BIGINT AS total_rows,
    coalesce(max(n) FILTER (content IS NULL), 0) AS missing_rows,
    coalesce(max(n) FILTER (content = ''), 0) AS empty_rows,
    count(content) AS distinct_values,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_value_rows,
    max(length(content)) FILTER (is_text) AS max_length
FROM counted
GROUP BY column_name
