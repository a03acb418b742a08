-- uses: sales_facts, customers_dim
-- Members for customers that have sales but no row in the customer dimension.
WITH late AS (
  SELECT customer_key AS key, COUNT(*) AS fact_rows FROM sales_facts
  WHERE customer_key <> -1 AND customer_key NOT IN (SELECT key FROM customers_dim) GROUP BY 1
), a AS (
  SELECT DISTINCT ON (a.c_custkey) a.*, n.n_name, r.r_name
  FROM account_arrivals a JOIN geo_nation n ON a.c_nationkey = n.n_nationkey JOIN geo_region r ON n.n_regionkey = r.r_regionkey
  ORDER BY a.c_custkey, a.arrival_seq DESC
)
SELECT late.key, CASE WHEN a.c_custkey IS NULL THEN 'unknown name' ELSE a.c_name END AS name,
       CASE WHEN a.c_custkey IS NULL THEN 'unknown address' ELSE a.c_address END AS address,
       COALESCE(a.n_name, CASE WHEN a.c_custkey IS NULL THEN 'unknown nation' END) AS nation,
       COALESCE(a.r_name, CASE WHEN a.c_custkey IS NULL THEN 'unknown region' END) AS region,
       CASE WHEN a.c_custkey IS NULL THEN 'unknown phone number' ELSE a.c_phone END AS phone,
       a.c_custkey IS NULL AS is_inferred, CAST(late.fact_rows AS BIGINT) AS fact_rows
FROM late LEFT JOIN a ON a.c_custkey = late.key
