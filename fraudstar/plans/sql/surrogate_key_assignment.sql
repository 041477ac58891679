SELECT trans_num, CAST(row_number() OVER (ORDER BY trans_num) AS BIGINT) AS key_id
FROM (SELECT DISTINCT trans_num FROM card_txn_raw WHERE trans_num IS NOT NULL)
