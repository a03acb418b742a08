-- uses: valid_customer_changes
-- The valid change with the greatest change_seq per customer.
SELECT c_custkey, change_seq, op, changed_at, ingested_at FROM valid_customer_changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY c_custkey ORDER BY change_seq DESC) = 1
