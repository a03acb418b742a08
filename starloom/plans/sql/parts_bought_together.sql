-- uses: sales_facts
-- Pairs of parts on one order, with the orders of each and the lift of the pair.
WITH items AS (SELECT DISTINCT order_num, part_key FROM sales_facts WHERE part_key <> -1),
parts AS (SELECT part_key, COUNT(*) AS orders FROM items GROUP BY 1),
pairs AS (SELECT a.part_key, b.part_key AS other_part_key, COUNT(*) AS orders_together
          FROM items a JOIN items b ON a.order_num = b.order_num AND a.part_key < b.part_key GROUP BY 1, 2)
SELECT p.part_key, p.other_part_key, p.orders_together, a.orders AS part_orders, b.orders AS other_part_orders,
       CAST(p.orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_num) FROM items) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN parts a ON p.part_key = a.part_key JOIN parts b ON p.other_part_key = b.part_key
