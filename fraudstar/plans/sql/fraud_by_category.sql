SELECT min(category) AS category, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct,
       CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM fact_transactions JOIN dim_merchant USING (merchant_id) GROUP BY strip_accents(lower(rtrim(category)))
