-- uses: sales_facts, customers_dim
-- Ten customers with the highest net sales per region; ties by key.
WITH t AS (
  SELECT c.region, c.key AS customer_key, c.name,
         CAST(COALESCE(SUM(f.net_sales), 0) AS DECIMAL(38,2)) AS net_sales
  FROM sales_facts f JOIN customers_dim c ON f.customer_key = c.key
  WHERE c.key <> -1
  GROUP BY c.region, c.key, c.name
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY net_sales DESC, customer_key ASC) AS rn FROM t
)
SELECT region, CAST(rn AS INTEGER) AS rank, customer_key, name, net_sales FROM r WHERE rn <= 10
