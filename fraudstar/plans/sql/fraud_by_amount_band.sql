SELECT CASE WHEN amount < 10 THEN '1) Unter 10 USD'
            WHEN amount BETWEEN 10 AND 50 THEN '2) 10 - 50 USD'
            WHEN amount BETWEEN 50 AND 100 THEN '3) 50 - 100 USD'
            WHEN amount BETWEEN 100 AND 500 THEN '4) 100 - 500 USD'
            ELSE '5) Über 500 USD' END AS amount_band,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST((20000 * sum(is_fraud) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct, CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS fraud_loss
FROM fact_transactions GROUP BY 1
