-- Rows of the export passing the validity rule.
SELECT user_id, product_id, product_category, transaction_datetime, purchase_amount, region, city, transaction_status
FROM purchases
WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
