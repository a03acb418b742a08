-- uses: customers_dim_versions, customers_history_scd2
-- All account versions; those of accounts without a version in force have labels for personal values.
WITH closed AS (SELECT c_custkey FROM customers_history_scd2 GROUP BY 1 HAVING NOT bool_or(is_current)),
v AS (SELECT d.*, c.c_custkey IS NOT NULL AS is_erased FROM customers_dim_versions d LEFT JOIN closed c ON d.customer_key = c.c_custkey)
SELECT customer_key, version, CASE WHEN is_erased THEN 'unknown name' ELSE name END AS name,
       CASE WHEN is_erased THEN 'unknown address' ELSE address END AS address, nation, region,
       CASE WHEN is_erased THEN 'unknown phone number' ELSE phone END AS phone, valid_from, valid_to, is_erased
FROM v
