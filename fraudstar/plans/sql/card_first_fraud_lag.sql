WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
    FROM card_txn_raw WHERE trans_num IS NOT NULL) WHERE r = 1),
l AS (SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM cur),
v AS (SELECT * FROM l WHERE t IS NOT NULL AND cc_num IS NOT NULL),
c AS (
  SELECT cc_num, min(t) AS first_seen,
         min(t) FILTER (WHERE is_fraud = 1) AS first_fraud_at,
         min_by(category, strftime(t, '%Y-%m-%d %H:%M:%S') || trans_num) FILTER (WHERE is_fraud = 1) AS first_fraud_category
  FROM v GROUP BY cc_num)
SELECT c.cc_num, c.first_seen, c.first_fraud_at,
       CAST(date_diff('day', CAST(c.first_seen AS DATE), CAST(c.first_fraud_at AS DATE)) AS INTEGER) AS days_to_first_fraud,
       CAST((SELECT count(*) FROM v WHERE v.cc_num = c.cc_num AND v.t < c.first_fraud_at AND v.is_fraud = 0) AS BIGINT)
         AS genuine_lines_before,
       c.first_fraud_category
FROM c WHERE c.first_fraud_at IS NOT NULL
