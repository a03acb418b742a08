-- uses: sales_facts
-- Lines, gross and net sales per discount rate.
SELECT discount, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(gross_sales), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM sales_facts GROUP BY 1
