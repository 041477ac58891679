WITH g AS (
  SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
         any_value(gender) AS gender, any_value(job) AS job, any_value(city) AS city, any_value(state) AS state,
         CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM fact_transactions JOIN dim_customer USING (customer_id) GROUP BY customer_id)
SELECT first_name, last_name, gender, job, city, state, txn_count, revenue, fraud_count
FROM g ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
