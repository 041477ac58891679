WITH latest AS (
  SELECT *, strip_accents(lower(rtrim(gender))) AS folded, min(gender) OVER (PARTITION BY strip_accents(lower(rtrim(gender)))) AS shown
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
        FROM card_txn_raw WHERE trans_num IS NOT NULL)
  WHERE r = 1),
cards AS (
  SELECT arg_min(shown, folded) AS gender, min(unix_time) FILTER (is_fraud = 1) AS hit,
         (coalesce(min(unix_time) FILTER (is_fraud = 1), max(unix_time)) - min(unix_time)) // 86400 AS duration
  FROM latest WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL GROUP BY cc_num),
days AS (SELECT gender, duration AS day, count(*) AS hits FROM cards WHERE hit IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT d.gender, d.day, d.hits, count(*) AS at_risk
  FROM days AS d JOIN cards AS c ON c.gender IS NOT DISTINCT FROM d.gender AND c.duration >= d.day GROUP BY ALL)
SELECT gender, day, at_risk, hits, product(1 - hits / at_risk) OVER (PARTITION BY gender ORDER BY day) AS survival FROM risk
