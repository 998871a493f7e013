-- Per region, rows and share of each status.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT region, transaction_status, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM valid GROUP BY region, transaction_status
