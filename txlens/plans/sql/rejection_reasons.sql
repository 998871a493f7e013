-- Rows breaking each validity rule; a row may break two.
SELECT 'status_null' AS reason, count(*) FILTER (WHERE transaction_status IS NULL) AS rows FROM purchases
UNION ALL
SELECT 'status_not_allowed', count(*) FILTER (
    WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('Success', 'Failed', 'Pending'))
FROM purchases
UNION ALL
SELECT 'amount_null', count(*) FILTER (WHERE purchase_amount IS NULL) FROM purchases
UNION ALL
SELECT 'amount_not_finite', count(*) FILTER (WHERE purchase_amount IS NOT NULL AND NOT isfinite(purchase_amount))
FROM purchases
UNION ALL
SELECT 'amount_not_positive', count(*) FILTER (WHERE isfinite(purchase_amount) AND purchase_amount <= 0)
FROM purchases
