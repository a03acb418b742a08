-- uses: customers_history_scd2
-- Balance of every open account at the end of each month from 1992-01 to 1998-12.
WITH m AS (
  SELECT range AS first, range + INTERVAL 1 MONTH AS t
  FROM range(TIMESTAMP '1992-01-01 00:00:00', TIMESTAMP '1999-01-01 00:00:00', INTERVAL 1 MONTH)
), held AS (
  SELECT m.first, h.c_custkey, h.c_acctbal
  FROM m JOIN customers_history_scd2 h ON h.valid_from < m.t AND (h.valid_to IS NULL OR h.valid_to >= m.t)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.first, h.c_custkey ORDER BY h.version DESC) = 1
), opened AS (
  SELECT c_custkey, CAST(date_trunc('month', valid_from) AS TIMESTAMP) AS first, COUNT(*) AS n FROM customers_history_scd2 GROUP BY 1, 2
)
SELECT CAST(year(held.first) * 100 + month(held.first) AS BIGINT) AS month_key, held.c_custkey AS customer_key,
       held.c_acctbal AS balance, CAST(COALESCE(o.n, 0) AS BIGINT) AS changes
FROM held LEFT JOIN opened o ON o.c_custkey = held.c_custkey AND o.first = held.first
