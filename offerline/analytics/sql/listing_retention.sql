-- Each weekly cohort of new items in its own week and every later one.
-- uses: daily_item_snapshots
WITH weekly AS (
    SELECT
        itemid, date_trunc('week', snapshot_date)::DATE AS monday, last(available ORDER BY snapshot_date) AS available
    FROM daily_item_snapshots
    GROUP BY ALL
), expected AS (
    SELECT *, unnest(range(((SELECT max(monday) FROM weekly) - cohort_week) // 7 + 1))::INTEGER AS weeks_after
    FROM (SELECT itemid, min(monday) AS cohort_week FROM weekly GROUP BY itemid)
)
SELECT
    cohort_week, weeks_after, count(*) AS cohort_items, count(monday) AS seen_items,
    count(*) FILTER (available) AS available_items, seen_items / cohort_items AS retention
FROM expected
LEFT JOIN weekly ON weekly.itemid = expected.itemid AND monday = cohort_week + 7 * weeks_after
GROUP BY cohort_week, weeks_after
