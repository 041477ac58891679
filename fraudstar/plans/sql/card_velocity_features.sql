WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
    FROM card_txn_raw WHERE trans_num IS NOT NULL) WHERE r = 1),
v AS (SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS txn_time FROM cur)
SELECT trans_num, cc_num, txn_time, amt, is_fraud,
       CAST(count(*) OVER w - 1 AS BIGINT) AS prior_24h_count,
       CAST(coalesce(sum(amt) OVER w, 0) - coalesce(amt, 0) AS DECIMAL(20,2)) AS prior_24h_amount
FROM v WHERE txn_time IS NOT NULL AND cc_num IS NOT NULL
WINDOW w AS (PARTITION BY cc_num ORDER BY txn_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
