SELECT min(gender) AS gender, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct,
       CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount))) / 100.0 AS DECIMAL(14,2)) AS avg_amount, CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM fact_transactions JOIN dim_customer USING (customer_id) GROUP BY strip_accents(lower(rtrim(gender)))
