-- uses: sales_facts, date_dim
-- Share of net sales from weekend orders, by order year.
WITH t AS (
  SELECT d.year,
         CAST(COALESCE(SUM(f.net_sales) FILTER (WHERE d.is_weekend), 0) AS DECIMAL(38,2)) AS weekend_net_sales,
         CAST(COALESCE(SUM(f.net_sales), 0) AS DECIMAL(38,2)) AS total_net_sales
  FROM sales_facts f LEFT JOIN date_dim d ON f.order_date_key = d.key
  GROUP BY 1
)
SELECT year, weekend_net_sales, total_net_sales,
       CASE WHEN total_net_sales = 0 THEN NULL ELSE CAST(weekend_net_sales AS DOUBLE) / CAST(total_net_sales AS DOUBLE) END AS weekend_share
FROM t
