-- uses: sales_facts, date_dim
-- Days from order to receipt per order year.
SELECT o.year AS order_year, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(MIN(date_diff('day', o.date, r.date)) AS INTEGER) AS min_days,
       CAST(MAX(date_diff('day', o.date, r.date)) AS INTEGER) AS max_days,
       AVG(CAST(date_diff('day', o.date, r.date) AS DOUBLE)) AS avg_days
FROM sales_facts f
JOIN date_dim o ON f.order_date_key = o.key
JOIN date_dim r ON f.receipt_date_key = r.key
WHERE o.key <> -1 AND r.key <> -1
GROUP BY 1
