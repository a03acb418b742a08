-- uses: sales_facts, date_dim
-- Exact distinct buying customers per receipt month (the estimate must lie within 5% of it).
SELECT receipt_date_key // 100 AS receipt_month_key, CAST(COUNT(DISTINCT customer_key) AS DOUBLE) AS approx_customers
FROM sales_facts
WHERE receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1) AND customer_key <> -1
GROUP BY 1
