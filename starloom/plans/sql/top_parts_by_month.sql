-- uses: sales_facts, date_dim
-- Five parts with the most units received per calendar month.
WITH t AS (
  SELECT f.receipt_date_key // 100 AS receipt_month_key, f.part_key,
         COALESCE(SUM(f.num_parts), 0) AS num_parts
  FROM sales_facts f
  WHERE f.receipt_date_key IN (SELECT key FROM date_dim WHERE key <> -1) AND f.part_key <> -1
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY receipt_month_key ORDER BY num_parts DESC, part_key ASC) AS rn FROM t
)
SELECT CAST(receipt_month_key AS BIGINT) AS receipt_month_key, CAST(rn AS INTEGER) AS rank, part_key,
       CAST(num_parts AS DECIMAL(38,2)) AS num_parts
FROM r WHERE rn <= 5
