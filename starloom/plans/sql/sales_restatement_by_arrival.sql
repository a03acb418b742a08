-- Net sales of each receipt month by how many months later they became known.
WITH f AS (
  SELECT l.l_receiptdate AS d, GREATEST(l.ingested_at, o.ingested_at) AS known,
         CAST(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(18,2)))
              * (1 + CAST(l.l_tax AS DECIMAL(18,2)))
              * (1 - CASE WHEN l.l_returnflag = 'R' THEN 1 ELSE 0 END) AS DECIMAL(18,2)) AS net_sales
  FROM order_line l JOIN order_header o ON l.l_orderkey = o.o_orderkey
  WHERE l.l_linenumber IS NOT NULL AND l.l_receiptdate BETWEEN DATE '1992-01-01' AND DATE '1998-12-31'
), g AS (
  SELECT CAST(year(d) * 100 + month(d) AS BIGINT) AS receipt_month_key,
         CAST((year(known) - year(d)) * 12 + month(known) - month(d) AS INTEGER) AS months_after,
         CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
  FROM f WHERE known IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, SUM(net_sales) OVER (PARTITION BY receipt_month_key ORDER BY months_after) AS known_net_sales,
         SUM(net_sales) OVER (PARTITION BY receipt_month_key) AS whole
  FROM g
)
SELECT receipt_month_key, months_after, lines, net_sales, CAST(known_net_sales AS DECIMAL(38,2)) AS known_net_sales,
       CAST(known_net_sales AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) AS known_share
FROM k
