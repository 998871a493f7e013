-- NULL count of each contract column of the export.
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM purchases
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM purchases
UNION ALL SELECT 'product_category', count(*) FILTER (WHERE product_category IS NULL) FROM purchases
UNION ALL SELECT 'transaction_datetime', count(*) FILTER (WHERE transaction_datetime IS NULL) FROM purchases
UNION ALL SELECT 'purchase_amount', count(*) FILTER (WHERE purchase_amount IS NULL) FROM purchases
UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM purchases
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM purchases
UNION ALL SELECT 'transaction_status', count(*) FILTER (WHERE transaction_status IS NULL) FROM purchases
