-- uses: sales_facts, customers_dim
-- Net sales by nation within region, region subtotals and a grand total.
WITH f AS (
  SELECT CASE WHEN c.key IS NULL THEN 'unknown region' ELSE c.region END AS region,
         CASE WHEN c.key IS NULL THEN 'unknown nation' ELSE c.nation END AS nation, s.net_sales
  FROM sales_facts s LEFT JOIN customers_dim c ON s.customer_key = c.key
)
SELECT CASE GROUPING(region, nation) WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, nation, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales, CAST(COUNT(*) AS BIGINT) AS lines
FROM f GROUP BY ROLLUP (region, nation)
