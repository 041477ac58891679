SELECT CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss FROM fact_transactions
