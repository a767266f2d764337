-- Each distinct property of each offer.
-- uses: current_offers
SELECT DISTINCT
    itemid, catid, sales, category_items, all_items,
    trim(split_part(piece, ':', 1), ' ') AS facet_name, trim(piece[strpos(piece, ':') + 1:], ' ') AS facet_value
FROM (
    SELECT
        *,
        unnest(string_split(
            translate(properties_list, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ[]''"', 'abcdefghijklmnopqrstuvwxyz'), ','
        )) AS piece
    FROM (
        SELECT *, count(*) OVER (PARTITION BY catid) AS category_items, count(*) OVER () AS all_items
        FROM current_offers
    )
)
WHERE contains(piece, ':') AND facet_name <> '' AND facet_value <> ''
