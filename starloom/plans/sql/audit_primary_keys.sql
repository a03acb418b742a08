-- uses: customers_dim, parts_dim, date_dim, month_dim, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
-- Repeated primary-key values of the seven warehouse tables.
SELECT 'customers_dim' AS table_name, COALESCE(CAST(key AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM customers_dim GROUP BY key HAVING COUNT(*) > 1
UNION ALL
SELECT 'parts_dim', COALESCE(CAST(key AS VARCHAR), 'NULL'), COUNT(*) FROM parts_dim GROUP BY key HAVING COUNT(*) > 1
UNION ALL
SELECT 'date_dim', COALESCE(CAST(key AS VARCHAR), 'NULL'), COUNT(*) FROM date_dim GROUP BY key HAVING COUNT(*) > 1
UNION ALL
SELECT 'month_dim', COALESCE(CAST(key AS VARCHAR), 'NULL'), COUNT(*) FROM month_dim GROUP BY key HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_facts', COALESCE(CAST(order_num AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(line_item_num AS VARCHAR), 'NULL'), COUNT(*)
FROM sales_facts GROUP BY order_num, line_item_num HAVING COUNT(*) > 1
UNION ALL
SELECT 'daily_sales_snapshot', COALESCE(CAST(receipt_date_key AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(customer_key AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(part_key AS VARCHAR), 'NULL'), COUNT(*)
FROM daily_sales_snapshot GROUP BY receipt_date_key, customer_key, part_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'monthly_sales_snapshot', COALESCE(CAST(reciept_month_key AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(customer_key AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(part_key AS VARCHAR), 'NULL'), COUNT(*)
FROM monthly_sales_snapshot GROUP BY reciept_month_key, customer_key, part_key HAVING COUNT(*) > 1
