-- uses: sales_facts, date_dim
-- Calendar days with no receipt.
SELECT d.key AS receipt_date_key, d.date, d.day_of_week_name
FROM date_dim d WHERE d.key NOT IN (SELECT receipt_date_key FROM sales_facts)
