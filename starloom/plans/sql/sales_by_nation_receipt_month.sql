-- uses: monthly_sales_snapshot, customers_dim
-- Monthly sales by customer nation from the monthly snapshot.
SELECT CASE WHEN c.key IS NULL THEN 'unknown nation' ELSE c.nation END AS nation, m.reciept_month_key,
       CAST(SUM(m.gross_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(m.sales_returned) AS DECIMAL(38,2)) AS sales_returned,
       CAST(SUM(m.net_sales) AS DECIMAL(38,2)) AS net_sales
FROM monthly_sales_snapshot m LEFT JOIN customers_dim c ON m.customer_key = c.key
GROUP BY 1, 2
