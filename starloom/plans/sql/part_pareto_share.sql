-- uses: sales_facts
-- Parts ranked by gross sales with their cumulative share of the total.
WITH t AS (
  SELECT part_key, SUM(gross_sales) AS gross_sales FROM sales_facts WHERE part_key <> -1 GROUP BY 1
  HAVING SUM(gross_sales) IS NOT NULL
)
SELECT part_key, CAST(ROW_NUMBER() OVER (ORDER BY gross_sales DESC, part_key ASC) AS BIGINT) AS rank,
       CAST(gross_sales AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(gross_sales) OVER (ORDER BY gross_sales DESC, part_key ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(SUM(gross_sales) OVER () AS DOUBLE) AS cumulative_share
FROM t
