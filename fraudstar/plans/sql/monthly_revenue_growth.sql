WITH m AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
  FROM fact_transactions JOIN dim_date USING (date_id) GROUP BY year, month),
p AS (SELECT year, month, revenue, lag(revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev_revenue FROM m)
SELECT year, month, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN
         CAST(sign((revenue - prev_revenue) * prev_revenue)
              * ((20000 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) + abs(CAST(prev_revenue * 100 AS HUGEINT)))
                 // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(20,2)) END AS growth_pct
FROM p
