WITH g AS (SELECT min(merchant) AS merchant, count(*) AS lines FROM card_txn_raw GROUP BY strip_accents(lower(rtrim(merchant))))
SELECT merchant, CAST(lines AS DOUBLE) AS approx_lines FROM g WHERE lines >= 0.01 * (SELECT count(*) FROM card_txn_raw)
