WITH joined AS (
  SELECT {'year': CAST(d.year AS INTEGER), 'month': CAST(d.month AS INTEGER)} AS ym, f.amount, f.is_fraud, f.customer_id,
         min(m.category) OVER (PARTITION BY strip_accents(lower(rtrim(m.category)))) AS category,
         min(c.state) OVER (PARTITION BY strip_accents(lower(rtrim(c.state)))) AS state,
         min(c.gender) OVER (PARTITION BY strip_accents(lower(rtrim(c.gender)))) AS gender
  FROM fact_transactions f JOIN dim_date d USING (date_id) JOIN dim_merchant m USING (merchant_id)
  JOIN dim_customer c ON f.customer_id = c.customer_id
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(ym) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
         CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END), ''), 'total') AS level,
       ym.year AS year, ym.month AS month, category, state, gender, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0) AS DECIMAL(20,2)) AS fraud_loss,
       count(DISTINCT customer_id) AS customers
FROM joined GROUP BY CUBE (ym, category, state, gender)
