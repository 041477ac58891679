WITH m AS (SELECT f.merchant_id, merchant_name, CAST(year AS INT) AS year, CAST(month AS INT) AS month, count(*) AS n, count(*) FILTER (is_fraud = 1) AS k
  FROM fact_transactions f JOIN dim_merchant USING (merchant_id) JOIN dim_date USING (date_id)
  WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
p AS (SELECT a.merchant_id, a.merchant_name, a.year, a.month, a.n, a.k, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS pn, CAST(coalesce(sum(b.k), 0) AS BIGINT) AS pk
  FROM m a LEFT JOIN m b ON a.merchant_id = b.merchant_id AND (b.year, b.month) < (a.year, a.month) GROUP BY ALL),
w AS (SELECT *, k / n AS r, pk / nullif(pn, 0) AS pr, 1.96::DOUBLE AS z FROM p),
i AS (SELECT *, (r + z*z/(2*n)) / (1 + z*z/n) AS c, z * sqrt(r*(1-r)/n + z*z/(4*n*n)) / (1 + z*z/n) AS h,
  (pr + z*z/(2*nullif(pn, 0))) / (1 + z*z/nullif(pn, 0)) AS pc, z * sqrt(pr*(1-pr)/nullif(pn, 0) + z*z/(4*nullif(pn, 0)*nullif(pn, 0))) / (1 + z*z/nullif(pn, 0)) AS ph FROM w)
SELECT merchant_id, merchant_name, year, month, n AS txn_count, k AS fraud_count, pn AS prior_txn_count, pk AS prior_fraud_count,
  r AS fraud_rate, r - pr AS rate_change, c - h > pc + ph OR c + h < pc - ph AS significant FROM i
