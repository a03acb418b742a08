-- One fact row per order line: the latest arrival wins; keys whose latest rows differ are left out.
WITH l AS (SELECT * FROM order_line WHERE l_linenumber IS NOT NULL),
m AS (SELECT l_orderkey, l_linenumber, MAX(ingested_at) AS mx FROM l GROUP BY 1, 2),
w AS (SELECT DISTINCT l.* FROM l JOIN m USING (l_orderkey, l_linenumber) WHERE l.ingested_at = m.mx),
ok AS (SELECT l_orderkey, l_linenumber FROM w GROUP BY 1, 2 HAVING COUNT(*) = 1)
SELECT CAST(o.o_orderkey AS BIGINT) AS order_num,
       CAST(w.l_linenumber AS INTEGER) AS line_item_num,
       CAST(COALESCE(o.o_custkey, -1) AS BIGINT) AS customer_key,
       CAST(COALESCE(w.l_partkey, -1) AS BIGINT) AS part_key,
       CAST(w.l_quantity AS DECIMAL(18,2)) AS num_parts,
       CAST(w.l_extendedprice AS DECIMAL(18,2)) AS gross_sales,
       CAST(w.l_discount AS DECIMAL(18,2)) AS discount,
       CAST(w.l_tax AS DECIMAL(18,2)) AS tax,
       CAST(CAST(w.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(w.l_discount AS DECIMAL(18,2)))
            * (1 + CAST(w.l_tax AS DECIMAL(18,2)))
            * (1 - CASE WHEN w.l_returnflag = 'R' THEN 1 ELSE 0 END) AS DECIMAL(18,2)) AS net_sales,
       CASE WHEN w.l_linestatus = 'F' THEN 1 ELSE 0 END AS is_fulfilled,
       CASE WHEN w.l_returnflag = 'R' THEN 1 ELSE 0 END AS is_returned,
       COALESCE(CAST(year(o.o_orderdate) * 10000 + month(o.o_orderdate) * 100 + day(o.o_orderdate) AS BIGINT), -1) AS order_date_key,
       COALESCE(CAST(year(w.l_commitdate) * 10000 + month(w.l_commitdate) * 100 + day(w.l_commitdate) AS BIGINT), -1) AS commit_date_key,
       COALESCE(CAST(year(w.l_receiptdate) * 10000 + month(w.l_receiptdate) * 100 + day(w.l_receiptdate) AS BIGINT), -1) AS receipt_date_key,
       COALESCE(CAST(year(w.l_shipdate) * 10000 + month(w.l_shipdate) * 100 + day(w.l_shipdate) AS BIGINT), -1) AS ship_date_key
FROM w JOIN ok USING (l_orderkey, l_linenumber)
JOIN order_header o ON w.l_orderkey = o.o_orderkey
