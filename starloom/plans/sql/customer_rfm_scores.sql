-- uses: sales_facts
-- Customers scored 1 to 5 by how many others do strictly worse.
WITH bought AS (SELECT *, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day FROM sales_facts
                WHERE customer_key <> -1 AND order_date_key BETWEEN 19920101 AND 19981231),
c AS (SELECT customer_key, CAST((SELECT MAX(day) FROM bought) - MAX(day) AS INTEGER) AS recency_days, COUNT(DISTINCT order_num) AS orders,
             CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales FROM bought GROUP BY 1)
SELECT customer_key, recency_days, orders, net_sales,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY net_sales) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
