WITH latest AS (
  SELECT * FROM card_txn_raw WHERE trans_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, src_file DESC, row_idx DESC) = 1
), pairs AS (
  SELECT trans_num, cc_num, is_fraud, merch_lat, merch_lng, lag(trans_num) OVER w AS prev_trans_num,
         unix_time - lag(unix_time) OVER w AS elapsed_seconds,
         lag(merch_lat) OVER w AS prev_lat, lag(merch_lng) OVER w AS prev_lng
  FROM latest WHERE merch_lat IS NOT NULL AND merch_lng IS NOT NULL
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time, trans_num)
), distances AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(power(sin(radians(merch_lat - prev_lat) / 2), 2)
         + cos(radians(prev_lat)) * cos(radians(merch_lat)) * power(sin(radians(merch_lng - prev_lng) / 2), 2)))) AS distance_km
  FROM pairs WHERE prev_trans_num IS NOT NULL
)
SELECT trans_num, prev_trans_num, cc_num, elapsed_seconds, distance_km, is_fraud
FROM distances WHERE distance_km > 900.0 * elapsed_seconds / 3600
