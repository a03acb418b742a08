-- Referential breaks in the raw extracts.
SELECT 'order_line.l_orderkey' AS column_name, 'order_header.o_orderkey' AS referenced_column,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT l_orderkey) AS BIGINT) AS orphan_values
FROM order_line WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM order_header WHERE o_orderkey IS NOT NULL)
UNION ALL
SELECT 'order_line.l_partkey', 'part_catalog.p_partkey', COUNT(*), COUNT(DISTINCT l_partkey)
FROM order_line WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part_catalog WHERE p_partkey IS NOT NULL)
UNION ALL
SELECT 'order_header.o_custkey', 'customer_master.c_custkey', COUNT(*), COUNT(DISTINCT o_custkey)
FROM order_header WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer_master WHERE c_custkey IS NOT NULL)
UNION ALL
SELECT 'customer_master.c_nationkey', 'geo_nation.n_nationkey', COUNT(*), COUNT(DISTINCT c_nationkey)
FROM customer_master WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM geo_nation WHERE n_nationkey IS NOT NULL)
UNION ALL
SELECT 'geo_nation.n_regionkey', 'geo_region.r_regionkey', COUNT(*), COUNT(DISTINCT n_regionkey)
FROM geo_nation WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM geo_region WHERE r_regionkey IS NOT NULL)
