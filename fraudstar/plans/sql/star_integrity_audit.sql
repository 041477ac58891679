SELECT 'card_txn_raw' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS n FROM card_txn_raw
UNION ALL SELECT 'dim_customer', 'rows', count(*) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'null_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'duplicate_id', (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_merchant', 'rows', count(*) FROM dim_merchant
UNION ALL SELECT 'dim_merchant', 'null_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM dim_merchant
UNION ALL SELECT 'dim_merchant', 'duplicate_id', (SELECT count(*) FROM (SELECT merchant_id FROM dim_merchant WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'rows', count(*) FROM dim_date
UNION ALL SELECT 'dim_date', 'null_id', count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'duplicate_id', (SELECT count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_transactions', 'rows', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'null_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'duplicate_id', (SELECT count(*) FROM (SELECT transaction_id FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_transactions', 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'null_merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'null_date_id', count(*) FILTER (WHERE date_id IS NULL) FROM fact_transactions
UNION ALL SELECT 'fact_transactions', 'orphan_customer_id', count(*) FROM fact_transactions f WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'fact_transactions', 'orphan_merchant_id', count(*) FROM fact_transactions f WHERE merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_merchant d WHERE d.merchant_id = f.merchant_id)
UNION ALL SELECT 'fact_transactions', 'orphan_date_id', count(*) FROM fact_transactions f WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
