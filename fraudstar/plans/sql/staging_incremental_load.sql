SELECT src_file, min(arrived_at) AS arrived_at, CAST(count(DISTINCT row_idx) AS BIGINT) AS rows_loaded
FROM card_txn_raw GROUP BY src_file
