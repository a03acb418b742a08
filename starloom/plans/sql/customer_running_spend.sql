-- uses: sales_facts, date_dim
-- Monthly net sales per customer with a running total over the customer's months.
WITH m AS (
  SELECT customer_key, receipt_date_key // 100 AS receipt_month_key,
         CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
  FROM sales_facts
  WHERE receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1)
  GROUP BY 1, 2
)
SELECT customer_key, CAST(receipt_month_key AS BIGINT) AS receipt_month_key, net_sales,
       CAST(SUM(net_sales) OVER (PARTITION BY customer_key ORDER BY receipt_month_key
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_net_sales
FROM m
