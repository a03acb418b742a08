-- uses: valid_customer_changes
-- One row per account version; a version ends at the next change of its key.
WITH e AS (
  SELECT c_custkey, CAST(-9223372036854775807 AS BIGINT) AS seq, 'M' AS op, TIMESTAMP '1992-01-01 00:00:00' AS ts,
         c_name, c_address, c_nationkey, c_phone, c_mktsegment, c_acctbal
  FROM customer_master
  UNION ALL
  SELECT c_custkey, change_seq, op, changed_at, c_name, c_address, c_nationkey, c_phone, c_mktsegment, c_acctbal
  FROM valid_customer_changes
), n AS (SELECT *, LEAD(ts) OVER (PARTITION BY c_custkey ORDER BY seq) AS next_at FROM e)
SELECT c_custkey, CAST(ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY seq) AS INTEGER) AS version,
       ts AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current,
       c_name, c_address, c_nationkey, c_phone, c_mktsegment, c_acctbal
FROM n WHERE op <> 'D'
