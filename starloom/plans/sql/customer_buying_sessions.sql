-- uses: sales_facts
-- Runs of a customer's order dates with gaps of at most 30 days.
WITH bought AS (SELECT *, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day FROM sales_facts
                WHERE customer_key <> -1 AND order_date_key BETWEEN 19920101 AND 19981231),
days AS (SELECT DISTINCT customer_key, day FROM bought),
gaps AS (SELECT *, day - LAG(day) OVER (PARTITION BY customer_key ORDER BY day) AS gap FROM days),
runs AS (SELECT *, 1 + COUNT(*) FILTER (WHERE gap > 30) OVER (PARTITION BY customer_key ORDER BY day) AS session FROM gaps)
SELECT r.customer_key, CAST(r.session AS INTEGER) AS session, MIN(b.order_date_key) AS first_order_date_key, MAX(b.order_date_key) AS last_order_date_key,
       COUNT(DISTINCT b.order_num) AS orders, CAST(COALESCE(SUM(b.net_sales), 0) AS DECIMAL(38,2)) AS net_sales,
       CAST(MAX(CASE WHEN r.gap > 30 THEN r.gap END) AS INTEGER) AS days_since_previous
FROM runs r JOIN bought b ON r.customer_key = b.customer_key AND r.day = b.day GROUP BY 1, 2
