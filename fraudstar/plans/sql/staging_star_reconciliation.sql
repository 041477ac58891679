WITH s AS (
  SELECT trans_num, amt, is_fraud FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
    FROM card_txn_raw WHERE trans_num IS NOT NULL) WHERE r = 1),
f AS (SELECT trans_num, amount, CAST(is_fraud AS INTEGER) AS is_fraud FROM fact_transactions WHERE trans_num IS NOT NULL),
st AS (
  SELECT coalesce(s.trans_num, f.trans_num) AS trans_num,
         CASE WHEN bool_and(f.trans_num IS NULL) THEN 'only_staging'
              WHEN bool_and(s.trans_num IS NULL) THEN 'only_fact'
              WHEN bool_and(f.amount IS NOT DISTINCT FROM s.amt AND f.is_fraud IS NOT DISTINCT FROM s.is_fraud) THEN 'both_equal'
              ELSE 'both_differ' END AS status
  FROM s FULL OUTER JOIN f ON s.trans_num = f.trans_num
  GROUP BY 1),
names AS (SELECT * FROM (VALUES ('only_staging'), ('only_fact'), ('both_equal'), ('both_differ')) t(status))
SELECT names.status, CAST(count(st.trans_num) AS BIGINT) AS n
FROM names LEFT JOIN st USING (status) GROUP BY names.status
