-- Valid customer changes, one row per change_seq.
SELECT DISTINCT ON (change_seq) * FROM customer_updates WHERE op IN ('I', 'U', 'D')
