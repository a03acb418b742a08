-- uses: sales_facts, date_dim, daily_sales_snapshot, monthly_sales_snapshot
-- Fact, daily and monthly totals per measure over the calendar's sales.
WITH f AS (
  SELECT COALESCE(SUM(num_parts), 0) AS num_parts, COALESCE(SUM(num_parts * is_returned), 0) AS num_parts_returned,
         COALESCE(SUM(gross_sales), 0) AS gross_sales, COALESCE(SUM(gross_sales * is_returned), 0) AS sales_returned,
         COALESCE(SUM(net_sales), 0) AS net_sales
  FROM sales_facts WHERE receipt_date_key IN (SELECT key FROM date_dim)
), d AS (
  SELECT SUM(num_parts) AS num_parts, SUM(num_parts_returned) AS num_parts_returned, SUM(gross_sales) AS gross_sales,
         SUM(sales_returned) AS sales_returned, SUM(net_sales) AS net_sales FROM daily_sales_snapshot
), m AS (
  SELECT SUM(num_parts) AS num_parts, SUM(num_parts_returned) AS num_parts_returned, SUM(gross_sales) AS gross_sales,
         SUM(sales_returned) AS sales_returned, SUM(net_sales) AS net_sales FROM monthly_sales_snapshot
), t AS (
  SELECT 'num_parts' AS measure, f.num_parts AS a, d.num_parts AS b, m.num_parts AS c FROM f, d, m
  UNION ALL SELECT 'num_parts_returned', f.num_parts_returned, d.num_parts_returned, m.num_parts_returned FROM f, d, m
  UNION ALL SELECT 'gross_sales', f.gross_sales, d.gross_sales, m.gross_sales FROM f, d, m
  UNION ALL SELECT 'sales_returned', f.sales_returned, d.sales_returned, m.sales_returned FROM f, d, m
  UNION ALL SELECT 'net_sales', f.net_sales, d.net_sales, m.net_sales FROM f, d, m
)
SELECT measure, CAST(a AS DECIMAL(38,2)) AS fact_total, CAST(b AS DECIMAL(38,2)) AS daily_total,
       CAST(c AS DECIMAL(38,2)) AS monthly_total, (a = b AND b = c) AS agrees
FROM t
