-- Each seller with the figures of all sellers that it can reach through shared companies and stores.
WITH RECURSIVE accounts AS (
    SELECT DISTINCT
        seller_sellerid,
        unnest(['company ' || nullif(seller_companyid, ''), 'store ' || nullif(seller_storeid, '')]) AS tie
    FROM listings
    WHERE seller_sellerid IS NOT NULL
), reached AS (
    SELECT seller_sellerid, seller_sellerid AS other FROM accounts
    UNION
    SELECT reached.seller_sellerid, b.seller_sellerid
    FROM reached JOIN accounts AS a ON a.seller_sellerid = reached.other JOIN accounts AS b USING (tie)
), members AS (
    SELECT seller_sellerid, min(other) AS group_id FROM reached GROUP BY seller_sellerid
)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT seller_sellerid) AS group_sellers, count(DISTINCT itemid) AS group_items
    FROM listings JOIN members USING (seller_sellerid)
    GROUP BY group_id
) USING (group_id)
