-- Repeated order lines: copies, distinct versions and the latest arrival.
WITH v AS (SELECT *, COUNT(*) AS c FROM order_line WHERE l_linenumber IS NOT NULL GROUP BY ALL)
SELECT l_orderkey, l_linenumber, CAST(SUM(c) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions,
       MAX(ingested_at) AS latest_ingested_at
FROM v GROUP BY 1, 2 HAVING SUM(c) >= 2
