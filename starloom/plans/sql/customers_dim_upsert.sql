-- uses: valid_customer_changes
-- Current state: the last valid change decides; accounts without changes keep their extract row.
WITH l AS (
  SELECT * FROM valid_customer_changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY change_seq DESC) = 1
)
SELECT m.c_custkey, m.c_name, m.c_address, m.c_nationkey, m.c_phone, m.c_mktsegment, m.c_acctbal,
       CAST(NULL AS BIGINT) AS last_change_seq
FROM customer_master m WHERE m.c_custkey NOT IN (SELECT c_custkey FROM l)
UNION ALL
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_mktsegment, c_acctbal, change_seq
FROM l WHERE op <> 'D'
