-- Part dimension: renamed catalogue columns, plus the unknown member.
SELECT CAST(p_partkey AS BIGINT) AS key, p_name AS name, p_mfgr AS manufacturer, p_brand AS brand,
       p_type AS type, CAST(p_size AS INTEGER) AS size, p_container AS container,
       CAST(p_retailprice AS DECIMAL(18,2)) AS price
FROM part_catalog
UNION ALL
SELECT -1, 'unknown part', 'unknown manufacturer', 'unknown brand', 'unknown type', NULL,
       'unknown container', NULL
