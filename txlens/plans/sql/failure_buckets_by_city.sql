-- Failed valid rows per city and hour, with the previous non-empty hour's count.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
buckets AS (
    SELECT city, to_timestamp((epoch_us(transaction_datetime) // (60 * 60000000::BIGINT)) * (60 * 60)) AS bucket_start,
           count(*) AS failed_count
    FROM valid
    WHERE transaction_status = 'Failed' AND transaction_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT city, bucket_start, failed_count,
       lag(failed_count) OVER (PARTITION BY city ORDER BY bucket_start) AS lagged_failed_count
FROM buckets
