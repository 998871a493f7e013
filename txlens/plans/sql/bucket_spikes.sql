-- Hours whose failed count reaches the region's mean + 2.5 sample deviations.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
buckets AS (
    SELECT region, to_timestamp((epoch_us(transaction_datetime) // 3600000000) * 3600) AS bucket_start,
           count(*) AS failed_count
    FROM valid
    WHERE transaction_status = 'Failed' AND transaction_datetime IS NOT NULL
    GROUP BY ALL
),
bounded AS (
    SELECT region, bucket_start, failed_count,
           CASE WHEN count(*) OVER w <= 1 OR min(failed_count) OVER w = max(failed_count) OVER w
                THEN CAST(min(failed_count) OVER w AS DOUBLE)
                ELSE avg(failed_count) OVER w + 2.5 * stddev_samp(failed_count) OVER w END AS bound
    FROM buckets
    WINDOW w AS (PARTITION BY region)
)
SELECT * FROM bounded WHERE failed_count >= bound
