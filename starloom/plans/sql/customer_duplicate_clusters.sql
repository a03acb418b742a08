-- Accounts linked, directly or over others, by equal phones or by equal names and addresses.
WITH RECURSIVE a AS (
  SELECT c_custkey, regexp_replace(c_phone, '[^0-9]', '', 'g') AS phone,
         NULLIF(trim(regexp_replace(lower(c_name), '[\s\p{Z}]+', ' ', 'g')), '') AS name,
         NULLIF(trim(regexp_replace(lower(c_address), '[\s\p{Z}]+', ' ', 'g')), '') AS address
  FROM customer_master
), l AS (
  SELECT x.c_custkey AS a, y.c_custkey AS b FROM a x JOIN a y ON x.phone = y.phone AND length(x.phone) >= 7
  UNION SELECT x.c_custkey, y.c_custkey FROM a x JOIN a y ON x.name = y.name AND x.address = y.address
), reach AS (
  SELECT a, b FROM l UNION SELECT reach.a, l.b FROM reach JOIN l ON reach.b = l.a
)
SELECT a AS c_custkey, MIN(b) AS cluster_id, COUNT(*) AS cluster_size FROM reach GROUP BY a HAVING COUNT(*) > 1
