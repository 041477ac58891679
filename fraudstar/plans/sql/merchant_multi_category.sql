WITH r AS (SELECT * FROM card_txn_raw WHERE merchant IS NOT NULL AND category IS NOT NULL)
SELECT min(merchant) AS merchant, CAST(count(DISTINCT strip_accents(lower(rtrim(category)))) AS BIGINT) AS category_count,
       CAST(count(*) AS BIGINT) AS lines
FROM r GROUP BY strip_accents(lower(rtrim(merchant))) HAVING count(DISTINCT strip_accents(lower(rtrim(category)))) >= 2
