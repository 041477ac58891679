WITH g AS (
  SELECT min(category) AS category, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS txn_count, CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct
  FROM fact_transactions JOIN dim_merchant USING (merchant_id) GROUP BY strip_accents(lower(rtrim(category))))
SELECT category, revenue, txn_count, fraud_rate_pct,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank,
       CAST(rank() OVER (ORDER BY fraud_rate_pct DESC NULLS LAST) AS BIGINT) AS fraud_rank
FROM g
