WITH l AS (SELECT *, trans_datetime IS NOT NULL AND NOT (regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS bad FROM card_txn_raw),
o AS (SELECT *, first_name IS NULL OR last_name IS NULL OR street IS NULL OR merchant IS NULL OR category IS NULL OR trans_datetime IS NULL OR bad AS gone FROM l),
r AS (SELECT is_fraud, amt, unnest([
  {'k': 'staged', 'm': true}, {'k': 'loaded', 'm': NOT gone}, {'k': 'left_out', 'm': gone},
  {'k': 'null_first_name', 'm': first_name IS NULL}, {'k': 'null_last_name', 'm': last_name IS NULL}, {'k': 'null_street', 'm': street IS NULL},
  {'k': 'null_merchant', 'm': merchant IS NULL}, {'k': 'null_category', 'm': category IS NULL},
  {'k': 'null_trans_datetime', 'm': trans_datetime IS NULL}, {'k': 'bad_trans_datetime', 'm': bad}]) AS c FROM o)
SELECT c.k AS outcome, count(*) FILTER (c.m) AS lines, count(*) FILTER (c.m AND is_fraud = 1) AS fraud_lines,
  CAST(coalesce(sum(amt) FILTER (c.m), 0) AS DECIMAL(20,2)) AS amount
FROM r GROUP BY c.k
