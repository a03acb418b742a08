-- Customer dimension: customers joined to nation and region, plus the unknown member.
SELECT CAST(c.c_custkey AS BIGINT) AS key, c.c_name AS name, c.c_address AS address,
       n.n_name AS nation, r.r_name AS region, c.c_phone AS phone
FROM customer_master c
JOIN geo_nation n ON c.c_nationkey = n.n_nationkey
JOIN geo_region r ON n.n_regionkey = r.r_regionkey
UNION ALL
SELECT -1, 'unknown name', 'unknown address', 'unknown nation', 'unknown region', 'unknown phone number'
