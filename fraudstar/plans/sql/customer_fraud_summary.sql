SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM fact_transactions JOIN dim_customer USING (customer_id) GROUP BY customer_id
