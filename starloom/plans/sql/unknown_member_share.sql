-- uses: sales_facts
-- Share of fact rows on the unknown member, per foreign key.
WITH t AS (
  SELECT 'customer_key' AS column_name, COUNT(*) FILTER (WHERE customer_key = -1) AS u, COUNT(*) AS n FROM sales_facts
  UNION ALL SELECT 'part_key', COUNT(*) FILTER (WHERE part_key = -1), COUNT(*) FROM sales_facts
  UNION ALL SELECT 'order_date_key', COUNT(*) FILTER (WHERE order_date_key = -1), COUNT(*) FROM sales_facts
  UNION ALL SELECT 'commit_date_key', COUNT(*) FILTER (WHERE commit_date_key = -1), COUNT(*) FROM sales_facts
  UNION ALL SELECT 'receipt_date_key', COUNT(*) FILTER (WHERE receipt_date_key = -1), COUNT(*) FROM sales_facts
  UNION ALL SELECT 'ship_date_key', COUNT(*) FILTER (WHERE ship_date_key = -1), COUNT(*) FROM sales_facts
)
SELECT column_name, CAST(u AS BIGINT) AS unknown_rows, CAST(n AS BIGINT) AS total_rows,
       CASE WHEN n = 0 THEN NULL ELSE CAST(u AS DOUBLE) / n END AS share
FROM t
