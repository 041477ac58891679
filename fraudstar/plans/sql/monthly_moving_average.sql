WITH m AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM fact_transactions JOIN dim_date USING (date_id) GROUP BY year, month),
w AS (
  SELECT *, sum(revenue) OVER r AS rs, count(revenue) OVER r AS rn,
            sum(fraud_count) OVER r AS fs, count(fraud_count) OVER r AS fn
  FROM m WINDOW r AS (ORDER BY year NULLS FIRST, month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT year, month, revenue,
       CAST(sign(rs) * ((2 * abs(CAST(rs * 100 AS HUGEINT)) + rn) // (2 * rn)) / 100.0 AS DECIMAL(20,2)) AS revenue_ma,
       fraud_count,
       CAST((2 * fs + fn) // (2 * fn) AS DECIMAL(20,0)) AS fraud_ma
FROM w
