SELECT min(state) AS state, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_transactions JOIN dim_customer USING (customer_id) GROUP BY strip_accents(lower(rtrim(state)))
