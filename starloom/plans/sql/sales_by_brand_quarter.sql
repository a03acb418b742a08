-- uses: sales_facts, parts_dim, date_dim
-- Quantity and sales by part brand and receipt quarter.
SELECT CASE WHEN p.key IS NULL THEN 'unknown brand' ELSE p.brand END AS brand, d.year, d.quarter,
       CAST(COALESCE(SUM(f.num_parts), 0) AS DECIMAL(38,2)) AS num_parts,
       CAST(COALESCE(SUM(f.gross_sales), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(COALESCE(SUM(f.net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM sales_facts f
LEFT JOIN parts_dim p ON f.part_key = p.key
LEFT JOIN date_dim d ON f.receipt_date_key = d.key
GROUP BY 1, 2, 3
