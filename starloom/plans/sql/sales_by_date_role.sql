-- uses: sales_facts, date_dim
-- Yearly sales under each date role.
WITH r AS (
  SELECT 'order' AS role, order_date_key AS k, gross_sales, net_sales FROM sales_facts
  UNION ALL SELECT 'commit', commit_date_key, gross_sales, net_sales FROM sales_facts
  UNION ALL SELECT 'receipt', receipt_date_key, gross_sales, net_sales FROM sales_facts
  UNION ALL SELECT 'ship', ship_date_key, gross_sales, net_sales FROM sales_facts
)
SELECT r.role, d.year, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(r.gross_sales), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(COALESCE(SUM(r.net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM r LEFT JOIN date_dim d ON r.k = d.key
GROUP BY 1, 2
