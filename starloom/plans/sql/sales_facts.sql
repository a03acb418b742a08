-- Line fact: one row per order line with an order and a line number.
SELECT CAST(o.o_orderkey AS BIGINT) AS order_num,
       CAST(l.l_linenumber AS INTEGER) AS line_item_num,
       CAST(COALESCE(o.o_custkey, -1) AS BIGINT) AS customer_key,
       CAST(COALESCE(l.l_partkey, -1) AS BIGINT) AS part_key,
       CAST(l.l_quantity AS DECIMAL(18,2)) AS num_parts,
       CAST(l.l_extendedprice AS DECIMAL(18,2)) AS gross_sales,
       CAST(l.l_discount AS DECIMAL(18,2)) AS discount,
       CAST(l.l_tax AS DECIMAL(18,2)) AS tax,
       CAST(CAST(l.l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l.l_discount AS DECIMAL(18,2)))
            * (1 + CAST(l.l_tax AS DECIMAL(18,2)))
            * (1 - CASE WHEN l.l_returnflag = 'R' THEN 1 ELSE 0 END) AS DECIMAL(18,2)) AS net_sales,
       CASE WHEN l.l_linestatus = 'F' THEN 1 ELSE 0 END AS is_fulfilled,
       CASE WHEN l.l_returnflag = 'R' THEN 1 ELSE 0 END AS is_returned,
       COALESCE(CAST(year(o.o_orderdate) * 10000 + month(o.o_orderdate) * 100 + day(o.o_orderdate) AS BIGINT), -1) AS order_date_key,
       COALESCE(CAST(year(l.l_commitdate) * 10000 + month(l.l_commitdate) * 100 + day(l.l_commitdate) AS BIGINT), -1) AS commit_date_key,
       COALESCE(CAST(year(l.l_receiptdate) * 10000 + month(l.l_receiptdate) * 100 + day(l.l_receiptdate) AS BIGINT), -1) AS receipt_date_key,
       COALESCE(CAST(year(l.l_shipdate) * 10000 + month(l.l_shipdate) * 100 + day(l.l_shipdate) AS BIGINT), -1) AS ship_date_key
FROM order_line l
JOIN order_header o ON l.l_orderkey = o.o_orderkey
WHERE l.l_linenumber IS NOT NULL
