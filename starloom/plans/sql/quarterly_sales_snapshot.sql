-- uses: monthly_sales_snapshot
-- Monthly snapshot rolled up to receipt quarter.
SELECT CAST(CASE WHEN reciept_month_key = -1 THEN -1
                 ELSE (reciept_month_key // 100) * 10 + ((reciept_month_key % 100) - 1) // 3 + 1 END AS BIGINT) AS quarter_key,
       customer_key, part_key,
       CAST(SUM(num_parts) AS DECIMAL(38,2)) AS num_parts,
       CAST(SUM(num_parts_returned) AS DECIMAL(38,2)) AS num_parts_returned,
       CAST(SUM(gross_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(sales_returned) AS DECIMAL(38,2)) AS sales_returned,
       CAST(SUM(net_sales) AS DECIMAL(38,2)) AS net_sales
FROM monthly_sales_snapshot GROUP BY 1, 2, 3
