-- uses: sales_facts, daily_sales_snapshot, monthly_sales_snapshot
-- Rows of the line fact and both snapshots.
SELECT 'sales_facts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM sales_facts
UNION ALL SELECT 'daily_sales_snapshot', COUNT(*) FROM daily_sales_snapshot
UNION ALL SELECT 'monthly_sales_snapshot', COUNT(*) FROM monthly_sales_snapshot
