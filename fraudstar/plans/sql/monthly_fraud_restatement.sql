WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(arrived_at)), date_trunc('month', max(arrived_at)), INTERVAL 1 MONTH)) AS DATE) AS known_month
  FROM card_txn_raw
), known AS (
  SELECT known_month, trans_datetime, is_fraud, amt
  FROM months JOIN card_txn_raw ON arrived_at < known_month + INTERVAL 1 MONTH
  WHERE trans_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY known_month, trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) = 1
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS t
  FROM known
)
SELECT CAST(date_trunc('month', t) AS DATE) AS txn_month, known_month, count(*) AS txn_count,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2
