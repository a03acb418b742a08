-- uses: sales_facts_upsert, date_dim
-- Milestones of every order; only dates of the calendar count.
WITH days AS (SELECT key, CAST(strptime(CAST(key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM date_dim WHERE key <> -1),
per_order AS (
  SELECT f.order_num, MIN(s.key) AS first_ship, MAX(s.key) AS last_ship, MAX(r.key) AS last_receipt, COUNT(*) AS lines,
         SUM(f.is_fulfilled) AS fulfilled, SUM(f.is_returned) AS returned,
         COUNT(*) FILTER (WHERE r.key > c.key) AS late, SUM(f.net_sales) AS net_sales
  FROM sales_facts_upsert f
  LEFT JOIN days s ON f.ship_date_key = s.key
  LEFT JOIN days c ON f.commit_date_key = c.key
  LEFT JOIN days r ON f.receipt_date_key = r.key
  GROUP BY f.order_num)
SELECT CAST(o.o_orderkey AS BIGINT) AS order_num,
       CAST(COALESCE(o.o_custkey, -1) AS BIGINT) AS customer_key,
       COALESCE(d.key, -1) AS order_date_key,
       COALESCE(p.first_ship, -1) AS first_ship_date_key,
       COALESCE(p.last_ship, -1) AS last_ship_date_key,
       COALESCE(p.last_receipt, -1) AS last_receipt_date_key,
       COALESCE(p.lines, 0) AS lines,
       CAST(COALESCE(p.fulfilled, 0) AS BIGINT) AS fulfilled_lines,
       CAST(COALESCE(p.returned, 0) AS BIGINT) AS returned_lines,
       COALESCE(p.late, 0) AS late_lines,
       CAST(COALESCE(p.net_sales, 0) AS DECIMAL(38,2)) AS net_sales,
       CAST(s.day - d.day AS INTEGER) AS days_to_ship,
       CAST(r.day - d.day AS INTEGER) AS days_to_receive
FROM order_header o
LEFT JOIN per_order p ON o.o_orderkey = p.order_num
LEFT JOIN days d ON CAST(strftime(o.o_orderdate, '%Y%m%d') AS BIGINT) = d.key
LEFT JOIN days s ON p.first_ship = s.key
LEFT JOIN days r ON p.last_receipt = r.key
