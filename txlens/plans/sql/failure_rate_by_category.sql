-- Valid rows, failed rows and failure ratio (half-up, 4 places, exact) per product_category.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT product_category,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_transactions,
       CAST((20000 * count(*) FILTER (WHERE transaction_status = 'Failed') + count(*)) // (2 * count(*)) AS DOUBLE)
           / 10000 AS failed_ratio
FROM valid GROUP BY product_category
