-- uses: valid_customer_changes
-- One row per account version whose nation and region are known, plus the unknown member.
WITH e AS (
  SELECT c_custkey, CAST(-9223372036854775807 AS BIGINT) AS seq, 'M' AS op, TIMESTAMP '1992-01-01 00:00:00' AS ts,
         c_name, c_address, c_nationkey, c_phone
  FROM customer_master
  UNION ALL
  SELECT c_custkey, change_seq, op, changed_at, c_name, c_address, c_nationkey, c_phone FROM valid_customer_changes
), n AS (SELECT *, LEAD(ts) OVER (PARTITION BY c_custkey ORDER BY seq) AS next_at FROM e),
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY seq) AS version FROM n WHERE op <> 'D')
SELECT CASE WHEN v.op = 'M' THEN 2 * v.c_custkey ELSE 2 * CAST(v.seq AS HUGEINT) + 1 END AS key, v.c_custkey AS customer_key,
       CAST(v.version AS INTEGER) AS version, v.c_name AS name, v.c_address AS address, g.n_name AS nation, r.r_name AS region,
       v.c_phone AS phone, v.ts AS valid_from, v.next_at AS valid_to, v.next_at IS NULL AS is_current
FROM v JOIN geo_nation g ON v.c_nationkey = g.n_nationkey JOIN geo_region r ON g.n_regionkey = r.r_regionkey
UNION ALL
SELECT -1, -1, 0, 'unknown name', 'unknown address', 'unknown nation', 'unknown region', 'unknown phone number', NULL, NULL, true
