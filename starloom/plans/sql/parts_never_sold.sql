-- uses: sales_facts, parts_dim
-- Parts in the dimension that no order line has sold.
SELECT key, name, brand, price FROM parts_dim
WHERE key <> -1 AND key NOT IN (SELECT part_key FROM sales_facts)
