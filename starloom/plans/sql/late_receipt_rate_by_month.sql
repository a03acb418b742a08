-- uses: sales_facts, date_dim
-- Share of lines received after their committed date, by commit month.
SELECT d.year, d.month_number, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE f.receipt_date_key > f.commit_date_key) AS BIGINT) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE f.receipt_date_key > f.commit_date_key) AS DOUBLE) / COUNT(*) AS late_rate
FROM sales_facts f JOIN date_dim d ON f.commit_date_key = d.key
WHERE d.key <> -1 AND f.receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1)
GROUP BY 1, 2
