-- NULLs per column the warehouse reads from the six extracts, with the declared type.
SELECT 'geo_region' AS table_name, 'r_regionkey' AS column_name, 'int' AS declared_type, CAST(COUNT(*) FILTER (WHERE r_regionkey IS NULL) AS BIGINT) AS null_count FROM geo_region
UNION ALL SELECT 'geo_region', 'r_name', 'string', COUNT(*) FILTER (WHERE r_name IS NULL) FROM geo_region
UNION ALL SELECT 'geo_nation', 'n_nationkey', 'int', COUNT(*) FILTER (WHERE n_nationkey IS NULL) FROM geo_nation
UNION ALL SELECT 'geo_nation', 'n_name', 'string', COUNT(*) FILTER (WHERE n_name IS NULL) FROM geo_nation
UNION ALL SELECT 'geo_nation', 'n_regionkey', 'int', COUNT(*) FILTER (WHERE n_regionkey IS NULL) FROM geo_nation
UNION ALL SELECT 'customer_master', 'c_custkey', 'bigint', COUNT(*) FILTER (WHERE c_custkey IS NULL) FROM customer_master
UNION ALL SELECT 'customer_master', 'c_name', 'string', COUNT(*) FILTER (WHERE c_name IS NULL) FROM customer_master
UNION ALL SELECT 'customer_master', 'c_address', 'string', COUNT(*) FILTER (WHERE c_address IS NULL) FROM customer_master
UNION ALL SELECT 'customer_master', 'c_nationkey', 'int', COUNT(*) FILTER (WHERE c_nationkey IS NULL) FROM customer_master
UNION ALL SELECT 'customer_master', 'c_phone', 'string', COUNT(*) FILTER (WHERE c_phone IS NULL) FROM customer_master
UNION ALL SELECT 'part_catalog', 'p_partkey', 'bigint', COUNT(*) FILTER (WHERE p_partkey IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_name', 'string', COUNT(*) FILTER (WHERE p_name IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_mfgr', 'string', COUNT(*) FILTER (WHERE p_mfgr IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_brand', 'string', COUNT(*) FILTER (WHERE p_brand IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_type', 'string', COUNT(*) FILTER (WHERE p_type IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_size', 'int', COUNT(*) FILTER (WHERE p_size IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_container', 'string', COUNT(*) FILTER (WHERE p_container IS NULL) FROM part_catalog
UNION ALL SELECT 'part_catalog', 'p_retailprice', 'decimal(18,2)', COUNT(*) FILTER (WHERE p_retailprice IS NULL) FROM part_catalog
UNION ALL SELECT 'order_header', 'o_orderkey', 'bigint', COUNT(*) FILTER (WHERE o_orderkey IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'o_custkey', 'bigint', COUNT(*) FILTER (WHERE o_custkey IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'o_orderdate', 'date', COUNT(*) FILTER (WHERE o_orderdate IS NULL) FROM order_header
UNION ALL SELECT 'order_line', 'l_orderkey', 'bigint', COUNT(*) FILTER (WHERE l_orderkey IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_partkey', 'bigint', COUNT(*) FILTER (WHERE l_partkey IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_linenumber', 'int', COUNT(*) FILTER (WHERE l_linenumber IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_quantity', 'decimal(18,2)', COUNT(*) FILTER (WHERE l_quantity IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_extendedprice', 'decimal(18,2)', COUNT(*) FILTER (WHERE l_extendedprice IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_discount', 'decimal(18,2)', COUNT(*) FILTER (WHERE l_discount IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_tax', 'decimal(18,2)', COUNT(*) FILTER (WHERE l_tax IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_linestatus', 'string', COUNT(*) FILTER (WHERE l_linestatus IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_returnflag', 'string', COUNT(*) FILTER (WHERE l_returnflag IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_commitdate', 'date', COUNT(*) FILTER (WHERE l_commitdate IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_receiptdate', 'date', COUNT(*) FILTER (WHERE l_receiptdate IS NULL) FROM order_line
UNION ALL SELECT 'order_line', 'l_shipdate', 'date', COUNT(*) FILTER (WHERE l_shipdate IS NULL) FROM order_line
