-- The snapshot after every month of arrivals, rebuilt from scratch, and compared with the month before.
WITH months AS (SELECT DISTINCT date_trunc('month', ingested_at) AS m FROM
                (SELECT ingested_at FROM order_line UNION ALL SELECT ingested_at FROM order_header)),
numbered AS (SELECT m, CAST(year(m) * 100 + month(m) AS BIGINT) AS k, ROW_NUMBER() OVER (ORDER BY m) AS n FROM months),
seen AS (SELECT n.n, l.*, RANK() OVER (PARTITION BY n.n, l_orderkey, l_linenumber ORDER BY ingested_at DESC) AS age
         FROM order_line l JOIN numbered n ON l.ingested_at < n.m + INTERVAL 1 MONTH WHERE l_linenumber IS NOT NULL),
latest AS (SELECT DISTINCT * FROM seen WHERE age = 1),
sure AS (SELECT * FROM latest QUALIFY COUNT(*) OVER (PARTITION BY n, l_orderkey, l_linenumber) = 1),
f AS (SELECT s.n, COALESCE(year(l_receiptdate) * 100 + month(l_receiptdate), -1) AS r, COALESCE(o_custkey, -1) AS c, COALESCE(l_partkey, -1) AS p,
             l_quantity AS q, l_extendedprice AS g, CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END AS b,
             CAST(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))) * (1 + CAST(l_tax AS DECIMAL(18,2)))
                  * (1 - CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END) AS DECIMAL(18,2)) AS net
      FROM sure s JOIN order_header o ON l_orderkey = o_orderkey JOIN numbered x ON s.n = x.n AND o.ingested_at < x.m + INTERVAL 1 MONTH
      WHERE l_receiptdate IS NULL OR l_receiptdate BETWEEN DATE '1992-01-01' AND DATE '1998-12-31'),
sums AS (SELECT n, r, c, p, COALESCE(SUM(q), 0) AS a1, COALESCE(SUM(q * b), 0) AS a2, COALESCE(SUM(g), 0) AS a3,
                COALESCE(SUM(g * b), 0) AS a4, COALESCE(SUM(net), 0) AS a5 FROM f GROUP BY ALL),
both_sides AS (SELECT n, r, c, p, a1, a2, a3, a4, a5 FROM sums
               UNION ALL SELECT n + 1, r, c, p, -a1, -a2, -a3, -a4, -a5 FROM sums WHERE n < (SELECT MAX(n) FROM numbered)),
d AS (SELECT n, r, c, p, SUM(a1) AS a1, SUM(a2) AS a2, SUM(a3) AS a3, SUM(a4) AS a4, SUM(a5) AS a5 FROM both_sides GROUP BY ALL)
SELECT k AS arrival_month_key, CAST(r AS BIGINT) AS receipt_month_key, CAST(c AS BIGINT) AS customer_key, CAST(p AS BIGINT) AS part_key,
       CAST(a1 AS DECIMAL(38,2)) AS num_parts_change, CAST(a2 AS DECIMAL(38,2)) AS num_parts_returned_change,
       CAST(a3 AS DECIMAL(38,2)) AS gross_sales_change, CAST(a4 AS DECIMAL(38,2)) AS sales_returned_change, CAST(a5 AS DECIMAL(38,2)) AS net_sales_change
FROM d JOIN numbered USING (n) WHERE a1 <> 0 OR a2 <> 0 OR a3 <> 0 OR a4 <> 0 OR a5 <> 0
