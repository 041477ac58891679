SELECT CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount))) / 100.0 AS DECIMAL(14,2)) AS avg_amount,
       max(amount) AS max_amount, min(amount) AS min_amount,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CASE WHEN count(*) > 0 THEN CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) END AS fraud_rate_pct
FROM fact_transactions
