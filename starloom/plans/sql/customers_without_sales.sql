-- uses: sales_facts, customers_dim
-- Customers in the dimension that never appear on a sale.
SELECT key, name, nation, region FROM customers_dim
WHERE key <> -1 AND key NOT IN (SELECT customer_key FROM sales_facts)
