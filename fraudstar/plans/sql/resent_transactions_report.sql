SELECT trans_num, CAST(count(DISTINCT src_file) AS BIGINT) AS files, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at, count(DISTINCT is_fraud) > 1 AS label_changed
FROM card_txn_raw WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(DISTINCT src_file) >= 2
