-- uses: sales_facts_upsert
-- Order totals in cents, shared by gross sales with the largest remainders rounded up.
WITH l AS (SELECT order_num, line_item_num, part_key, CAST(o_totalprice * 100 AS HUGEINT) AS total,
                  CAST(GREATEST(COALESCE(gross_sales, 0), 0) * 100 AS HUGEINT) AS w
           FROM sales_facts_upsert JOIN order_header ON order_num = o_orderkey),
v AS (SELECT *, CASE WHEN SUM(w) OVER o = 0 THEN 1 ELSE w END AS weight FROM l WINDOW o AS (PARTITION BY order_num)),
s AS (SELECT *, CAST(SUM(weight) OVER (PARTITION BY order_num) AS HUGEINT) AS whole FROM v),
r AS (SELECT *, ((total * weight) % whole + whole) % whole AS lost FROM s),
f AS (SELECT *, (total * weight - lost) // whole AS cents FROM r)
SELECT order_num, line_item_num, part_key, CAST((cents + CASE WHEN
         ROW_NUMBER() OVER (PARTITION BY order_num ORDER BY lost DESC, line_item_num) <= total - SUM(cents) OVER (PARTITION BY order_num)
       THEN 1 ELSE 0 END) / CAST(100 AS DECIMAL(3,0)) AS DECIMAL(18,2)) AS allocated_total
FROM f
