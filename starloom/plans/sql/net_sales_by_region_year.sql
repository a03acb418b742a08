-- uses: sales_facts, customers_dim, date_dim
-- Net sales and lines by customer region and order year; unmatched keys take unknown labels.
SELECT CASE WHEN c.key IS NULL THEN 'unknown region' ELSE c.region END AS region,
       d.year AS order_year,
       CAST(COALESCE(SUM(f.net_sales), 0) AS DECIMAL(38,2)) AS net_sales,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM sales_facts f
LEFT JOIN customers_dim c ON f.customer_key = c.key
LEFT JOIN date_dim d ON f.order_date_key = d.key
GROUP BY 1, 2
