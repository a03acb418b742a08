-- Orders with no line at all.
SELECT o_orderkey, o_custkey, o_orderdate FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.l_orderkey = h.o_orderkey)
