WITH latest AS (
  SELECT *, min(category) OVER (PARTITION BY strip_accents(lower(rtrim(category)))) AS step
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) AS r
        FROM card_txn_raw WHERE trans_num IS NOT NULL)
  WHERE r = 1),
frauds AS (SELECT cc_num, min(unix_time) AS hit FROM latest WHERE is_fraud = 1 AND cc_num IS NOT NULL GROUP BY cc_num HAVING hit IS NOT NULL),
weeks AS (
  SELECT cc_num, step, unix_time >= hit - 604800 AS last_week, row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS n
  FROM latest JOIN frauds USING (cc_num)
  WHERE is_fraud = 0 AND category IS NOT NULL AND unix_time < hit AND unix_time >= hit - 1209600),
two AS (
  SELECT DISTINCT a.cc_num, a.last_week, a.step || ' > ' || b.step AS path, b.n
  FROM weeks AS a JOIN weeks AS b ON a.cc_num = b.cc_num AND a.last_week = b.last_week AND a.n < b.n),
three AS (
  SELECT DISTINCT a.cc_num, a.last_week, path || ' > ' || b.step AS path, b.n
  FROM two AS a JOIN weeks AS b ON a.cc_num = b.cc_num AND a.last_week = b.last_week AND a.n < b.n),
four AS (
  SELECT DISTINCT a.cc_num, a.last_week, path || ' > ' || b.step AS path, b.n
  FROM three AS a JOIN weeks AS b ON a.cc_num = b.cc_num AND a.last_week = b.last_week AND a.n < b.n)
SELECT path, count(DISTINCT cc_num) FILTER (last_week) AS cards, count(DISTINCT cc_num) FILTER (NOT last_week) AS cards_week_before
FROM (FROM two UNION ALL FROM three UNION ALL FROM four)
GROUP BY path HAVING cards >= 2 AND 100 * cards >= 5 * (SELECT count(*) FROM frauds)
