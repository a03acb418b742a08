-- uses: sales_facts, customers_dim_versions
-- The line fact with the account version in force at the end of the order day.
WITH f AS (
  SELECT s.*, CASE WHEN order_date_key <> -1 AND customer_key <> -1 THEN CAST(make_date(
           CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER), CAST(order_date_key % 100 AS INTEGER)) + 1 AS TIMESTAMP) END AS t
  FROM sales_facts s
)
SELECT f.* EXCLUDE (t), COALESCE(v.key, -1) AS customer_version_key, COALESCE(v.version, 0) AS customer_version
FROM f LEFT JOIN customers_dim_versions v
  ON v.customer_key = f.customer_key AND v.valid_from < f.t AND (v.valid_to IS NULL OR v.valid_to >= f.t)
