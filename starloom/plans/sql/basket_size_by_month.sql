-- uses: sales_facts, date_dim
-- Orders, lines and mean lines per order by order month.
SELECT d.year, d.month_number, CAST(COUNT(DISTINCT f.order_num) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT f.order_num) AS avg_lines_per_order
FROM sales_facts f JOIN date_dim d ON f.order_date_key = d.key
WHERE d.key <> -1
GROUP BY 1, 2
