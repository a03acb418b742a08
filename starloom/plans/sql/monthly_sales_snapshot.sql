-- uses: daily_sales_snapshot
-- Monthly snapshot: daily sums per receipt month (yyyyMM, -1 kept), customer and part.
SELECT CAST(CASE WHEN receipt_date_key <> -1 THEN receipt_date_key // 100 ELSE receipt_date_key END AS BIGINT) AS reciept_month_key,
       customer_key, part_key,
       CAST(SUM(num_parts) AS DECIMAL(38,2)) AS num_parts,
       CAST(SUM(num_parts_returned) AS DECIMAL(38,2)) AS num_parts_returned,
       CAST(SUM(gross_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(sales_returned) AS DECIMAL(38,2)) AS sales_returned,
       CAST(SUM(net_sales) AS DECIMAL(38,2)) AS net_sales
FROM daily_sales_snapshot
GROUP BY 1, 2, 3
