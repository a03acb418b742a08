-- uses: sales_facts, customers_dim, parts_dim, date_dim
-- Net sales over every subset of region, brand and order year.
WITH f AS (
  SELECT CASE WHEN c.key IS NULL THEN 'unknown region' ELSE c.region END AS region,
         CASE WHEN p.key IS NULL THEN 'unknown brand' ELSE p.brand END AS brand,
         d.year AS year, s.net_sales
  FROM sales_facts s
  LEFT JOIN customers_dim c ON s.customer_key = c.key
  LEFT JOIN parts_dim p ON s.part_key = p.key
  LEFT JOIN date_dim d ON s.order_date_key = d.key
)
SELECT CAST(GROUPING(region, brand, year) AS INTEGER) AS grouping_id, region, brand, year,
       CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales, CAST(COUNT(*) AS BIGINT) AS lines
FROM f GROUP BY CUBE (region, brand, year)
