-- Sum of amounts of all valid rows.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT sum(purchase_amount) AS total_amount FROM valid
