-- Day calendar 1992-01-01 to 1998-12-31 with ten attributes, plus the unknown member.
-- DuckDB numbers weekdays from Sunday = 0, so one is added.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS key,
       d AS date,
       dayname(d) AS day_of_week_name,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       monthname(d) AS month_name,
       CAST(month(d) AS INTEGER) AS month_number,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(TIMESTAMP '1992-01-01', TIMESTAMP '1998-12-31', INTERVAL 1 DAY))
UNION ALL
SELECT -1, NULL, 'unknown day of week', NULL, NULL, NULL, NULL, 'unknown month', NULL, NULL, NULL, NULL
