-- uses: sales_facts, customers_history_scd2
-- Net sales by the nation of the account version in force at the end of the order day.
WITH f AS (
  SELECT s.*, CASE WHEN order_date_key <> -1 THEN
           make_date(CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER), CAST(order_date_key % 100 AS INTEGER)) END AS od
  FROM sales_facts s
), v AS (
  SELECT f.customer_key, f.order_date_key, f.od, f.net_sales, h.c_nationkey
  FROM f LEFT JOIN customers_history_scd2 h
    ON f.customer_key <> -1 AND f.order_date_key <> -1 AND h.c_custkey = f.customer_key
   AND h.valid_from < CAST(f.od + 1 AS TIMESTAMP)
   AND (h.valid_to IS NULL OR h.valid_to >= CAST(f.od + 1 AS TIMESTAMP))
)
SELECT COALESCE(n.n_name, 'unknown nation') AS nation, CAST(year(v.od) AS INTEGER) AS order_year,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(v.net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM v LEFT JOIN geo_nation n ON n.n_nationkey = v.c_nationkey
GROUP BY 1, 2
