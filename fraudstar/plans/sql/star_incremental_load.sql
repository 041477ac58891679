WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS txn_time
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
        FROM card_txn_raw WHERE trans_num IS NOT NULL) WHERE r = 1),
customers AS (
  SELECT strip_accents(lower(rtrim(first_name))) AS f, strip_accents(lower(rtrim(last_name))) AS l,
         strip_accents(lower(rtrim(street))) AS s, min(customer_id) AS customer_id
  FROM dim_customer GROUP BY ALL),
merchants AS (
  SELECT strip_accents(lower(rtrim(merchant_name))) AS m, strip_accents(lower(rtrim(category))) AS c, min(merchant_id) AS merchant_id
  FROM dim_merchant GROUP BY ALL),
dates AS (SELECT full_date, min(date_id) AS date_id FROM dim_date GROUP BY full_date)
SELECT cur.trans_num, 'inserted' AS action, amt AS amount, cur.is_fraud, customer_id AS known_customer_id,
       merchant_id AS known_merchant_id, date_id AS known_date_id
FROM cur
LEFT JOIN customers ON f = strip_accents(lower(rtrim(first_name))) AND l = strip_accents(lower(rtrim(last_name)))
  AND s = strip_accents(lower(rtrim(street)))
LEFT JOIN merchants ON m = strip_accents(lower(rtrim(merchant))) AND c = strip_accents(lower(rtrim(category)))
LEFT JOIN dates ON full_date = txn_time
WHERE txn_time IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL
  AND merchant IS NOT NULL AND category IS NOT NULL
  AND cur.trans_num NOT IN (SELECT trans_num FROM fact_transactions WHERE trans_num IS NOT NULL)
UNION ALL
SELECT cur.trans_num, 'updated', cur.amt, cur.is_fraud, NULL, NULL, NULL
FROM cur JOIN fact_transactions AS fact ON fact.trans_num = cur.trans_num
GROUP BY ALL
HAVING bool_or(fact.amount IS DISTINCT FROM cur.amt OR fact.is_fraud IS DISTINCT FROM cur.is_fraud)
