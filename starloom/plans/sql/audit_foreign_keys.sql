-- uses: customers_dim, parts_dim, date_dim, month_dim, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
-- Rows per declared foreign key whose non-NULL value has no dimension row.
SELECT 'sales_facts' AS table_name, 'customer_key' AS column_name, 'customers_dim' AS referenced_table,
       CAST(COUNT(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT key FROM customers_dim)) AS BIGINT) AS orphan_rows FROM sales_facts
UNION ALL SELECT 'sales_facts', 'part_key', 'parts_dim', COUNT(*) FILTER (WHERE part_key IS NOT NULL AND part_key NOT IN (SELECT key FROM parts_dim)) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'order_date_key', 'date_dim', COUNT(*) FILTER (WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT key FROM date_dim)) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'commit_date_key', 'date_dim', COUNT(*) FILTER (WHERE commit_date_key IS NOT NULL AND commit_date_key NOT IN (SELECT key FROM date_dim)) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'receipt_date_key', 'date_dim', COUNT(*) FILTER (WHERE receipt_date_key IS NOT NULL AND receipt_date_key NOT IN (SELECT key FROM date_dim)) FROM sales_facts
UNION ALL SELECT 'sales_facts', 'ship_date_key', 'date_dim', COUNT(*) FILTER (WHERE ship_date_key IS NOT NULL AND ship_date_key NOT IN (SELECT key FROM date_dim)) FROM sales_facts
UNION ALL SELECT 'daily_sales_snapshot', 'customer_key', 'customers_dim', COUNT(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT key FROM customers_dim)) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'part_key', 'parts_dim', COUNT(*) FILTER (WHERE part_key IS NOT NULL AND part_key NOT IN (SELECT key FROM parts_dim)) FROM daily_sales_snapshot
UNION ALL SELECT 'daily_sales_snapshot', 'receipt_date_key', 'date_dim', COUNT(*) FILTER (WHERE receipt_date_key IS NOT NULL AND receipt_date_key NOT IN (SELECT key FROM date_dim)) FROM daily_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'customer_key', 'customers_dim', COUNT(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT key FROM customers_dim)) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'part_key', 'parts_dim', COUNT(*) FILTER (WHERE part_key IS NOT NULL AND part_key NOT IN (SELECT key FROM parts_dim)) FROM monthly_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', 'reciept_month_key', 'month_dim', COUNT(*) FILTER (WHERE reciept_month_key IS NOT NULL AND reciept_month_key NOT IN (SELECT key FROM month_dim)) FROM monthly_sales_snapshot
