-- Change rows with a missing or unknown operation code.
SELECT change_seq, c_custkey, op, CASE WHEN op IS NULL THEN 'null op' ELSE 'unknown op' END AS reason
FROM customer_updates WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
