-- Sales and transactions of valid rows per region and UTC day.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT region, to_timestamp((epoch_us(transaction_datetime) // 86400000000) * 86400) AS day_start,
       sum(purchase_amount) AS total_sales, count(*) AS transactions
FROM valid WHERE transaction_datetime IS NOT NULL
GROUP BY ALL
