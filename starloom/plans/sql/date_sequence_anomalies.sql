-- Lines with dates out of sequence or outside the 1992-1998 calendar.
WITH j AS (SELECT l.*, h.o_orderdate FROM order_line l LEFT JOIN order_header h ON l.l_orderkey = h.o_orderkey)
SELECT 'ship_before_order' AS anomaly, CAST(COUNT(*) FILTER (WHERE l_shipdate < o_orderdate) AS BIGINT) AS lines FROM j
UNION ALL SELECT 'receipt_before_ship', COUNT(*) FILTER (WHERE l_receiptdate < l_shipdate) FROM j
UNION ALL SELECT 'outside_calendar', COUNT(*) FILTER (WHERE
    (l_shipdate IS NOT NULL AND (l_shipdate < DATE '1992-01-01' OR l_shipdate > DATE '1998-12-31'))
 OR (l_commitdate IS NOT NULL AND (l_commitdate < DATE '1992-01-01' OR l_commitdate > DATE '1998-12-31'))
 OR (l_receiptdate IS NOT NULL AND (l_receiptdate < DATE '1992-01-01' OR l_receiptdate > DATE '1998-12-31'))) FROM j
