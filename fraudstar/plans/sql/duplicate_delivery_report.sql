SELECT src_file, CAST(count(*) AS BIGINT) AS total_lines, CAST(count(DISTINCT row_idx) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT row_idx) AS BIGINT) AS repeated_lines
FROM card_txn_raw GROUP BY src_file HAVING count(*) > count(DISTINCT row_idx)
