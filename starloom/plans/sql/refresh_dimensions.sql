-- uses: customers_dim, parts_dim, date_dim, month_dim
-- Rows of each dimension.
SELECT 'customers_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers_dim
UNION ALL SELECT 'parts_dim', COUNT(*) FROM parts_dim
UNION ALL SELECT 'date_dim', COUNT(*) FROM date_dim
UNION ALL SELECT 'month_dim', COUNT(*) FROM month_dim
