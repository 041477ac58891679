WITH m AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM fact_transactions JOIN dim_date USING (date_id) GROUP BY year, month)
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS revenue_ytd,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0 THEN
         CAST((20000 * CAST(revenue * 100 AS HUGEINT) + CAST(sum(revenue) OVER (PARTITION BY year) * 100 AS HUGEINT))
              // (2 * CAST(sum(revenue) OVER (PARTITION BY year) * 100 AS HUGEINT)) / 100.0 AS DECIMAL(5,2)) END
         AS year_share_pct
FROM m
