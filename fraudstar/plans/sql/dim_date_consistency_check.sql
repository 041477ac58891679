WITH d AS (SELECT * FROM dim_date WHERE full_date IS NOT NULL)
SELECT 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS DISTINCT FROM year(full_date)) AS BIGINT) AS mismatches FROM d
UNION ALL SELECT 'month', CAST(count(*) FILTER (WHERE month IS DISTINCT FROM month(full_date)) AS BIGINT) FROM d
UNION ALL SELECT 'day', CAST(count(*) FILTER (WHERE day IS DISTINCT FROM day(full_date)) AS BIGINT) FROM d
UNION ALL SELECT 'hour', CAST(count(*) FILTER (WHERE hour IS DISTINCT FROM hour(full_date)) AS BIGINT) FROM d
UNION ALL SELECT 'weekday', CAST(count(*) FILTER (WHERE weekday IS DISTINCT FROM dayname(full_date)) AS BIGINT) FROM d
UNION ALL SELECT 'is_weekend', CAST(count(*) FILTER (WHERE is_weekend IS DISTINCT FROM
                  CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END) AS BIGINT) FROM d
