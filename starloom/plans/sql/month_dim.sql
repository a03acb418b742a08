-- Month calendar 1992-01 to 1998-12, dated the 1st, with days per month, plus the unknown member.
SELECT CAST(year(d) * 100 + month(d) AS BIGINT) AS key,
       d AS date,
       monthname(d) AS month_name,
       CAST(month(d) AS INTEGER) AS month_number,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year,
       CAST(date_diff('day', d, CAST(d + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS num_days
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(TIMESTAMP '1992-01-01', TIMESTAMP '1998-12-31', INTERVAL 1 MONTH))
UNION ALL
SELECT -1, NULL, 'unknown month', NULL, NULL, NULL, NULL
