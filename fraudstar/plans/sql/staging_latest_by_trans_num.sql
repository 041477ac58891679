SELECT trans_num, src_file, row_idx, arrived_at, trans_datetime, cc_num, amt, is_fraud
FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
      FROM card_txn_raw WHERE trans_num IS NOT NULL)
WHERE r = 1
