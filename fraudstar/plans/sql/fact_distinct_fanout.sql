WITH cv AS (
  SELECT DISTINCT strip_accents(lower(rtrim(first_name))) AS kf, strip_accents(lower(rtrim(last_name))) AS kl, strip_accents(lower(rtrim(gender))) AS kg, strip_accents(lower(rtrim(dob))) AS kd,
         strip_accents(lower(rtrim(job))) AS kj, strip_accents(lower(rtrim(street))) AS ks, strip_accents(lower(rtrim(city))) AS kc, strip_accents(lower(rtrim(state))) AS kt, lat, lng, city_pop
  FROM card_txn_raw),
cc AS (SELECT kf, kl, ks, count(*) AS n FROM cv GROUP BY kf, kl, ks),
mv AS (SELECT DISTINCT strip_accents(lower(rtrim(merchant))) AS km, strip_accents(lower(rtrim(category))) AS kc, merch_lat, merch_lng FROM card_txn_raw),
mc AS (SELECT km, kc, count(*) AS n FROM mv GROUP BY km, kc),
l AS (
  SELECT *, CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM card_txn_raw
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL
    AND merchant IS NOT NULL AND category IS NOT NULL)
SELECT l.src_file, l.row_idx, l.trans_num, CAST(cc.n * mc.n AS BIGINT) AS copies
FROM l
JOIN cc ON cc.kf = strip_accents(lower(rtrim(l.first_name))) AND cc.kl = strip_accents(lower(rtrim(l.last_name))) AND cc.ks = strip_accents(lower(rtrim(l.street)))
JOIN mc ON mc.km = strip_accents(lower(rtrim(l.merchant))) AND mc.kc = strip_accents(lower(rtrim(l.category)))
WHERE l.t IS NOT NULL
