-- uses: sales_facts, parts_dim
-- Share of lines and parts returned, by part type.
SELECT CASE WHEN p.key IS NULL THEN 'unknown type' ELSE p.type END AS type,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE f.is_returned = 1) AS BIGINT) AS returned_lines,
       CAST(COUNT(*) FILTER (WHERE f.is_returned = 1) AS DOUBLE) / COUNT(*) AS return_rate,
       CAST(COALESCE(SUM(f.num_parts) FILTER (WHERE f.is_returned = 1), 0) AS DECIMAL(38,2)) AS num_parts_returned
FROM sales_facts f LEFT JOIN parts_dim p ON f.part_key = p.key
GROUP BY 1
