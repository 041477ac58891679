WITH v AS (
  SELECT 'merchant' AS column_name, merchant AS spelling FROM card_txn_raw WHERE merchant IS NOT NULL
  UNION ALL SELECT 'category' AS column_name, category AS spelling FROM card_txn_raw WHERE category IS NOT NULL
  UNION ALL SELECT 'first_name' AS column_name, first_name AS spelling FROM card_txn_raw WHERE first_name IS NOT NULL
  UNION ALL SELECT 'last_name' AS column_name, last_name AS spelling FROM card_txn_raw WHERE last_name IS NOT NULL
  UNION ALL SELECT 'street' AS column_name, street AS spelling FROM card_txn_raw WHERE street IS NOT NULL
  UNION ALL SELECT 'city' AS column_name, city AS spelling FROM card_txn_raw WHERE city IS NOT NULL
  UNION ALL SELECT 'state' AS column_name, state AS spelling FROM card_txn_raw WHERE state IS NOT NULL
  UNION ALL SELECT 'gender' AS column_name, gender AS spelling FROM card_txn_raw WHERE gender IS NOT NULL
  UNION ALL SELECT 'job' AS column_name, job AS spelling FROM card_txn_raw WHERE job IS NOT NULL),
s AS (SELECT column_name, spelling, count(*) AS lines FROM v GROUP BY 1, 2),
g AS (SELECT *, min(spelling) OVER w AS group_spelling, count(*) OVER w AS variants
      FROM s WINDOW w AS (PARTITION BY column_name, strip_accents(lower(rtrim(spelling)))))
SELECT column_name, spelling, group_spelling, CAST(lines AS BIGINT) AS lines FROM g WHERE variants >= 2
