-- uses: sales_facts, date_dim
-- Share of lines fulfilled by ship month.
SELECT d.year, d.month_number, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE f.is_fulfilled = 1) AS BIGINT) AS fulfilled_lines,
       CAST(COUNT(*) FILTER (WHERE f.is_fulfilled = 1) AS DOUBLE) / COUNT(*) AS fulfilment_rate
FROM sales_facts f LEFT JOIN date_dim d ON f.ship_date_key = d.key
GROUP BY 1, 2
