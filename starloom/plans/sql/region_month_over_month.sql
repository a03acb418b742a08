-- uses: region_months
-- Previous month's net sales and the percentage change, per region.
WITH p AS (
  SELECT *, LAG(net_sales) OVER (PARTITION BY region ORDER BY receipt_month_key) AS prev_net_sales FROM region_months
)
SELECT region, receipt_month_key, net_sales, CAST(prev_net_sales AS DECIMAL(38,2)) AS prev_net_sales,
       CASE WHEN prev_net_sales IS NULL OR prev_net_sales = 0 THEN NULL
            ELSE CAST(net_sales - prev_net_sales AS DOUBLE) * 100 / CAST(prev_net_sales AS DOUBLE) END AS change_pct
FROM p
