-- uses: sales_facts, customers_dim, month_dim, date_dim
-- Net sales for every region and every calendar month, 0 when empty.
WITH regions AS (SELECT DISTINCT region FROM customers_dim),
months AS (SELECT key AS receipt_month_key FROM month_dim WHERE key <> -1),
sales AS (
  SELECT CASE WHEN c.key IS NULL THEN 'unknown region' ELSE c.region END AS region,
         f.receipt_date_key // 100 AS receipt_month_key, SUM(f.net_sales) AS net_sales
  FROM sales_facts f LEFT JOIN customers_dim c ON f.customer_key = c.key
  WHERE f.receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1)
  GROUP BY 1, 2
)
SELECT r.region, m.receipt_month_key, CAST(COALESCE(s.net_sales, 0) AS DECIMAL(38,2)) AS net_sales
FROM regions r CROSS JOIN months m
LEFT JOIN sales s ON s.region IS NOT DISTINCT FROM r.region AND s.receipt_month_key = m.receipt_month_key
