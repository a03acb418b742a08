-- uses: customer_duplicate_clusters, customers_dim, sales_facts
-- One row per person with an account in the customer dimension, plus the unknown member.
WITH p AS (
  SELECT m.c_custkey AS account, COALESCE(c.cluster_id, m.c_custkey) AS person, m.c_name, m.c_address, m.c_phone, d.key AS dim_key, d.nation, d.region
  FROM customer_master m LEFT JOIN customer_duplicate_clusters c ON m.c_custkey = c.c_custkey LEFT JOIN customers_dim d ON m.c_custkey = d.key
), f AS (SELECT customer_key, COUNT(*) AS n FROM sales_facts GROUP BY 1)
SELECT person AS key, (array_agg(c_name ORDER BY account) FILTER (c_name IS NOT NULL))[1] AS name,
       (array_agg(c_address ORDER BY account) FILTER (c_address IS NOT NULL))[1] AS address,
       (array_agg(nation ORDER BY account) FILTER (dim_key IS NOT NULL))[1] AS nation,
       (array_agg(region ORDER BY account) FILTER (dim_key IS NOT NULL))[1] AS region,
       (array_agg(c_phone ORDER BY account) FILTER (c_phone IS NOT NULL))[1] AS phone,
       COUNT(*) AS accounts, CAST(COALESCE(SUM(f.n), 0) AS BIGINT) AS fact_rows
FROM p LEFT JOIN f ON p.account = f.customer_key GROUP BY person HAVING COUNT(dim_key) > 0
UNION ALL
SELECT key, name, address, nation, region, phone, 0, COALESCE((SELECT n FROM f WHERE customer_key = -1), 0) FROM customers_dim WHERE key = -1
