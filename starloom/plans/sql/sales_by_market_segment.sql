-- uses: sales_facts
-- Net sales by normalised market segment of the buying customer.
WITH p AS (
  SELECT customer_key, COUNT(*) AS lines, SUM(net_sales) AS net_sales FROM sales_facts GROUP BY 1
), j AS (
  SELECT p.*, upper(trim(m.c_mktsegment)) AS segment FROM p LEFT JOIN customer_master m ON m.c_custkey = p.customer_key
)
SELECT CASE WHEN segment IS NULL OR segment = '' THEN 'UNKNOWN' ELSE segment END AS segment,
       CAST(COUNT(*) FILTER (WHERE customer_key <> -1) AS BIGINT) AS customers,
       CAST(SUM(lines) AS BIGINT) AS lines, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM j GROUP BY 1
