-- The stored fact after a refresh, which keeps nothing of the earlier one.
-- uses: sales_fact
SELECT * FROM sales_fact
