-- uses: sales_facts, date_dim
-- Customers by first order month; active cohort customers in each later month.
WITH a AS (
  SELECT DISTINCT customer_key, order_date_key // 100 AS order_month
  FROM sales_facts
  WHERE customer_key <> -1 AND order_date_key IN (SELECT key FROM date_dim WHERE key <> -1)
), c AS (SELECT customer_key, MIN(order_month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.cohort_month AS BIGINT) AS cohort_month,
       CAST(((a.order_month // 100) * 12 + a.order_month % 100) - ((c.cohort_month // 100) * 12 + c.cohort_month % 100) AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(COUNT(*) AS BIGINT) AS active_customers
FROM a JOIN c USING (customer_key) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
