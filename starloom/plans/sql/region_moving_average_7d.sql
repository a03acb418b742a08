-- uses: sales_facts, customers_dim, date_dim
-- Seven-day moving average of daily net sales per region over every calendar day.
WITH regions AS (SELECT DISTINCT region FROM customers_dim),
days AS (SELECT key AS receipt_date_key FROM date_dim WHERE key <> -1),
sales AS (
  SELECT CASE WHEN c.key IS NULL THEN 'unknown region' ELSE c.region END AS region,
         f.receipt_date_key, SUM(f.net_sales) AS net_sales
  FROM sales_facts f LEFT JOIN customers_dim c ON f.customer_key = c.key
  WHERE f.receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1)
  GROUP BY 1, 2
), g AS (
  SELECT r.region, d.receipt_date_key, CAST(COALESCE(s.net_sales, 0) AS DECIMAL(38,2)) AS net_sales
  FROM regions r CROSS JOIN days d
  LEFT JOIN sales s ON s.region IS NOT DISTINCT FROM r.region AND s.receipt_date_key = d.receipt_date_key
)
SELECT region, receipt_date_key, net_sales,
       AVG(CAST(net_sales AS DOUBLE)) OVER (PARTITION BY region ORDER BY receipt_date_key
                                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM g
