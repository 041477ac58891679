SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM fact_transactions JOIN dim_date USING (date_id) GROUP BY year, month
