-- uses: customers_dim, parts_dim, date_dim, month_dim, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
-- Rows of each of the seven warehouse tables.
SELECT 'customers_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers_dim
UNION ALL SELECT 'parts_dim', COUNT(*) FROM parts_dim
UNION ALL SELECT 'date_dim', COUNT(*) FROM date_dim
UNION ALL SELECT 'month_dim', COUNT(*) FROM month_dim
UNION ALL SELECT 'sales_facts', COUNT(*) FROM sales_facts
UNION ALL SELECT 'daily_sales_snapshot', COUNT(*) FROM daily_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', COUNT(*) FROM monthly_sales_snapshot
