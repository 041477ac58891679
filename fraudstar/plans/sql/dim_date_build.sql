SELECT DISTINCT CAST(strftime(t, '%Y%m%d%H%M%S') AS BIGINT) AS date_id, t AS full_date,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, dayname(t) AS weekday,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM card_txn_raw) WHERE t IS NOT NULL
