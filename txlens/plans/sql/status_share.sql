-- Share of valid rows per status.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT transaction_status, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY transaction_status
