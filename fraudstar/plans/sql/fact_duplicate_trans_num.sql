SELECT trans_num, CAST(count(*) AS BIGINT) AS copies, min(transaction_id) AS first_transaction_id,
       count(DISTINCT (customer_id, merchant_id, date_id, amount, is_fraud)) = 1 AS same_values
FROM fact_transactions WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) >= 2
