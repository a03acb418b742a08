-- uses: region_months
-- Cumulative net sales from January to each month, per region and year.
SELECT region, receipt_month_key, net_sales,
       CAST(SUM(net_sales) OVER (PARTITION BY region, receipt_month_key // 100 ORDER BY receipt_month_key
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_net_sales
FROM region_months
