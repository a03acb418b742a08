-- uses: sales_facts, customers_dim, parts_dim, date_dim
-- Each fact row and foreign-key column whose value has no dimension row.
SELECT order_num, line_item_num, 'customer_key' AS column_name, customer_key AS missing_key FROM sales_facts
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT key FROM customers_dim)
UNION ALL SELECT order_num, line_item_num, 'part_key', part_key FROM sales_facts
WHERE part_key IS NOT NULL AND part_key NOT IN (SELECT key FROM parts_dim)
UNION ALL SELECT order_num, line_item_num, 'order_date_key', order_date_key FROM sales_facts
WHERE order_date_key NOT IN (SELECT key FROM date_dim)
UNION ALL SELECT order_num, line_item_num, 'commit_date_key', commit_date_key FROM sales_facts
WHERE commit_date_key NOT IN (SELECT key FROM date_dim)
UNION ALL SELECT order_num, line_item_num, 'receipt_date_key', receipt_date_key FROM sales_facts
WHERE receipt_date_key NOT IN (SELECT key FROM date_dim)
UNION ALL SELECT order_num, line_item_num, 'ship_date_key', ship_date_key FROM sales_facts
WHERE ship_date_key NOT IN (SELECT key FROM date_dim)
