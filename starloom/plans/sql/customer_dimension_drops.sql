-- Customers the customer dimension leaves out, with the first reason that applies.
SELECT c.c_custkey,
       CASE WHEN c.c_nationkey IS NULL THEN 'null nation'
            WHEN NOT EXISTS (SELECT 1 FROM geo_nation n WHERE n.n_nationkey = c.c_nationkey) THEN 'unknown nation'
            WHEN EXISTS (SELECT 1 FROM geo_nation n WHERE n.n_nationkey = c.c_nationkey AND n.n_regionkey IS NULL) THEN 'null region'
            ELSE 'unknown region' END AS reason
FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM geo_nation n JOIN geo_region r ON n.n_regionkey = r.r_regionkey
                  WHERE n.n_nationkey = c.c_nationkey)
