-- uses: sales_facts
-- Order and line numbers held by two or more fact rows.
SELECT order_num, line_item_num, CAST(COUNT(*) AS BIGINT) AS row_count
FROM sales_facts GROUP BY 1, 2 HAVING COUNT(*) > 1
