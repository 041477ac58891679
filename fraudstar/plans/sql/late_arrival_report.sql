SELECT CAST(date_diff('day', CAST(CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE), CAST(arrived_at AS DATE)) AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_lines
FROM card_txn_raw GROUP BY 1
