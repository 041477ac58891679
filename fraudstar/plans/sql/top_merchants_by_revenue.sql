WITH g AS (
  SELECT merchant_id, any_value(merchant_name) AS merchant_name, any_value(category) AS category,
         CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM fact_transactions JOIN dim_merchant USING (merchant_id) GROUP BY merchant_id)
SELECT merchant_name, category, txn_count, revenue, fraud_count
FROM g ORDER BY revenue DESC NULLS LAST, merchant_id LIMIT 10
