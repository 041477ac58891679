WITH d AS (
  SELECT is_fraud, 2 * 6371 * asin(sqrt(least(1.0,
           pow(sin(radians(merch_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_lng - lng) / 2), 2)))) AS km
  FROM card_txn_raw WHERE lat IS NOT NULL AND lng IS NOT NULL AND merch_lat IS NOT NULL AND merch_lng IS NOT NULL)
SELECT CAST(10 * floor(km / 10) AS INTEGER) AS band_km, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_lines,
       CAST((20000 * count(*) FILTER (WHERE is_fraud = 1) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM d GROUP BY 1
