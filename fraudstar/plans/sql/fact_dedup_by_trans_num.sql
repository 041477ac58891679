SELECT transaction_id, customer_id, merchant_id, date_id, amount, trans_num, is_fraud
FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY transaction_id) AS r FROM fact_transactions)
WHERE trans_num IS NULL OR r = 1
