-- uses: sales_facts, date_dim
-- Fact rows whose receipt day is outside the calendar, per day.
SELECT receipt_date_key, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(gross_sales), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM sales_facts
WHERE receipt_date_key <> -1 AND receipt_date_key NOT IN (SELECT key FROM date_dim)
GROUP BY 1
