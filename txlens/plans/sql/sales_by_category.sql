-- Sum of amounts of valid rows per product_category, NULL one group.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT product_category, sum(purchase_amount) AS total_sales FROM valid GROUP BY product_category
