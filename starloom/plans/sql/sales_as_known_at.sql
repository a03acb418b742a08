-- For each instant, the latest arrival of every line before it; lines whose latest rows differ are left out.
WITH instants AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS as_of FROM generate_series(1993, 2000) t(y)),
seen AS (SELECT as_of, l.*, RANK() OVER (PARTITION BY as_of, l_orderkey, l_linenumber ORDER BY ingested_at DESC) AS age
         FROM order_line l JOIN instants ON l.ingested_at < as_of WHERE l_linenumber IS NOT NULL),
latest AS (SELECT DISTINCT * FROM seen WHERE age = 1),
sure AS (SELECT * FROM latest QUALIFY COUNT(*) OVER (PARTITION BY as_of, l_orderkey, l_linenumber) = 1)
SELECT as_of, CAST(year(o_orderdate) AS INTEGER) AS order_year, COUNT(*) AS lines,
       CAST(COALESCE(SUM(CAST(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2))) * (1 + CAST(l_tax AS DECIMAL(18,2)))
            * (1 - CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END) AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS net_sales
FROM sure s JOIN order_header o ON l_orderkey = o_orderkey AND o.ingested_at < as_of GROUP BY 1, 2
