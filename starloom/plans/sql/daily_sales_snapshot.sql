-- uses: sales_facts, date_dim
-- Daily snapshot as an outer join of the facts to the calendar, grouped after defaulting keys.
SELECT d.key AS receipt_date_key,
       CAST(COALESCE(s.customer_key, -1) AS BIGINT) AS customer_key,
       CAST(COALESCE(s.part_key, -1) AS BIGINT) AS part_key,
       CAST(COALESCE(SUM(s.num_parts), 0) AS DECIMAL(28,2)) AS num_parts,
       CAST(COALESCE(SUM(s.num_parts * s.is_returned), 0) AS DECIMAL(38,2)) AS num_parts_returned,
       CAST(COALESCE(SUM(s.gross_sales), 0) AS DECIMAL(28,2)) AS gross_sales,
       CAST(COALESCE(SUM(s.gross_sales * s.is_returned), 0) AS DECIMAL(38,2)) AS sales_returned,
       CAST(COALESCE(SUM(s.net_sales), 0) AS DECIMAL(28,2)) AS net_sales
FROM sales_facts s
RIGHT JOIN date_dim d ON s.receipt_date_key = d.key
GROUP BY 1, 2, 3
