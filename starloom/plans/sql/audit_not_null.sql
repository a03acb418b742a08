-- uses: customers_dim, parts_dim, date_dim, month_dim, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
-- NULLs in the 22 declared NOT NULL columns.
SELECT 'customers_dim' AS table_name, 'key' AS column_name, CAST(COUNT(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_count FROM customers_dim
UNION ALL SELECT 'parts_dim', 'key', COUNT(*) FILTER (WHERE key IS NULL) FROM parts_dim
UNION ALL SELECT 'date_dim', 'key', COUNT(*) FILTER (WHERE key IS NULL) FROM date_dim
UNION ALL SELECT 'month_dim', 'key', COUNT(*) FILTER (WHERE key IS NULL) FROM month_dim
UNION ALL SELECT 'sales_facts', 'order_num', COUNT(*) FILTER (WHERE order_num IS NULL) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'line_item_num', COUNT(*) FILTER (WHERE line_item_num IS NULL) FROM sales_facts
UNION ALL SELECT 'daily_sales_snapshot', 'receipt_date_key', COUNT(*) FILTER (WHERE receipt_date_key IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'part_key', COUNT(*) FILTER (WHERE part_key IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'num_parts', COUNT(*) FILTER (WHERE num_parts IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'num_parts_returned', COUNT(*) FILTER (WHERE num_parts_returned IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'gross_sales', COUNT(*) FILTER (WHERE gross_sales IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'sales_returned', COUNT(*) FILTER (WHERE sales_returned IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'net_sales', COUNT(*) FILTER (WHERE net_sales IS NULL) FROM daily_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'reciept_month_key', COUNT(*) FILTER (WHERE reciept_month_key IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'customer_key', COUNT(*) FILTER (WHERE customer_key IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'part_key', COUNT(*) FILTER (WHERE part_key IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'num_parts', COUNT(*) FILTER (WHERE num_parts IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'num_parts_returned', COUNT(*) FILTER (WHERE num_parts_returned IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'gross_sales', COUNT(*) FILTER (WHERE gross_sales IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'sales_returned', COUNT(*) FILTER (WHERE sales_returned IS NULL) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'net_sales', COUNT(*) FILTER (WHERE net_sales IS NULL) FROM monthly_sales_snapshot
