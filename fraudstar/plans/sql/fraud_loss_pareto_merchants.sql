WITH g AS (
  SELECT merchant_id, CAST(sum(CASE WHEN is_fraud = 1 THEN amount END) AS DECIMAL(20,2)) AS fraud_loss
  FROM fact_transactions JOIN dim_merchant USING (merchant_id) GROUP BY merchant_id),
k AS (
  SELECT merchant_id, fraud_loss,
         CAST(row_number() OVER (ORDER BY fraud_loss DESC, merchant_id) AS BIGINT) AS loss_rank,
         CAST(sum(fraud_loss) OVER (ORDER BY fraud_loss DESC, merchant_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(20,2)) AS cumulative_loss,
         sum(fraud_loss) OVER () AS total
  FROM g WHERE fraud_loss > 0)
SELECT merchant_id, fraud_loss, loss_rank, cumulative_loss,
       CAST((20000 * CAST(cumulative_loss * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) / 100.0 AS DECIMAL(5,2)) AS cumulative_share_pct
FROM k
