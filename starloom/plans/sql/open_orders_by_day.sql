-- uses: sales_facts_upsert, date_dim
-- Every open line listed on every day that it is open, and counted.
SELECT d.key AS date_key, COUNT(DISTINCT f.order_num) AS open_orders, COUNT(f.order_num) AS open_lines,
       COUNT(*) FILTER (WHERE f.ship_date_key <> -1 AND f.ship_date_key <= d.key) AS lines_in_transit,
       CAST(COALESCE(SUM(f.gross_sales), 0) AS DECIMAL(38,2)) AS open_gross_sales
FROM date_dim d LEFT JOIN sales_facts_upsert f
  ON f.order_date_key <= d.key AND f.receipt_date_key > d.key
 AND f.order_date_key BETWEEN 19920101 AND 19981231 AND f.receipt_date_key BETWEEN 19920101 AND 19981231
WHERE d.key <> -1 GROUP BY 1
