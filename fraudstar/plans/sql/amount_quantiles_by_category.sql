WITH c AS (
  SELECT strip_accents(lower(rtrim(category))) AS k, min(category) OVER (PARTITION BY strip_accents(lower(rtrim(category)))) AS category, amount
  FROM fact_transactions JOIN dim_merchant USING (merchant_id) WHERE amount IS NOT NULL),
r AS (
  SELECT k, category, amount, row_number() OVER (PARTITION BY k ORDER BY amount) AS i, count(*) OVER (PARTITION BY k) AS n
  FROM c)
SELECT any_value(category) AS category, CAST(any_value(n) AS BIGINT) AS amount_count,
       min(amount) FILTER (WHERE i >= (50 * n + 99) // 100) AS p50,
       min(amount) FILTER (WHERE i >= (90 * n + 99) // 100) AS p90,
       min(amount) FILTER (WHERE i >= (99 * n + 99) // 100) AS p99
FROM r GROUP BY k
