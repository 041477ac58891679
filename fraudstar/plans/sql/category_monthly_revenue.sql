SELECT min(category) AS category, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM fact_transactions JOIN dim_merchant USING (merchant_id) JOIN dim_date USING (date_id)
GROUP BY strip_accents(lower(rtrim(category))), year, month
