WITH history AS (
  SELECT *, strftime(txn_time, '%Y%m%d%H%M%S') || trans_num AS place FROM (
    SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS txn_time,
      row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
    FROM card_txn_raw WHERE trans_num IS NOT NULL)
  WHERE r = 1 AND txn_time IS NOT NULL)
SELECT transaction_id,
       arg_max(h.city, place) FILTER (h.city IS NOT NULL) AS city, arg_max(h.state, place) FILTER (h.state IS NOT NULL) AS state,
       arg_max(h.zip, place) FILTER (h.zip IS NOT NULL) AS zip, arg_max(h.job, place) FILTER (h.job IS NOT NULL) AS job
FROM fact_transactions
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_customer AS c USING (customer_id)
LEFT JOIN history AS h
  ON strip_accents(lower(rtrim(h.first_name))) = strip_accents(lower(rtrim(c.first_name)))
  AND strip_accents(lower(rtrim(h.last_name))) = strip_accents(lower(rtrim(c.last_name)))
  AND strip_accents(lower(rtrim(h.street))) = strip_accents(lower(rtrim(c.street))) AND h.txn_time <= full_date
GROUP BY transaction_id
