WITH outages AS (
-- Consecutive hours at or above a region's bucket-spike bound, merged into windows.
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
),
spikes AS (SELECT * FROM bounded WHERE failed_count >= bound),
runs AS (
    SELECT region, bucket_start, failed_count,
           epoch(bucket_start)::BIGINT // 3600 - row_number() OVER (PARTITION BY region ORDER BY bucket_start) AS run
    FROM spikes
)
SELECT region, min(bucket_start) AS window_start, max(bucket_start) + INTERVAL 1 HOUR AS window_end,
       count(*) AS buckets, sum(failed_count)::BIGINT AS failed_rows
FROM runs GROUP BY region, run
), during AS (
    SELECT o.region, window_start, window_end, count(p.transaction_status) AS transactions,
        count(*) FILTER (transaction_status = 'Failed') AS failed_transactions,
        coalesce(sum(purchase_amount) FILTER (transaction_status = 'Success'), 0) AS completed_sales,
        coalesce(sum(purchase_amount) FILTER (transaction_status = 'Failed'), 0) AS failed_amount
    FROM outages o LEFT JOIN purchases p ON o.region IS NOT DISTINCT FROM p.region
        AND transaction_datetime >= window_start AND transaction_datetime < window_end
        AND transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount::DOUBLE)
    GROUP BY ALL
), partner AS (
    SELECT o.region, window_start, count(p.transaction_status) AS partner_transactions,
        count(*) FILTER (transaction_status = 'Failed') AS partner_failed_transactions
    FROM outages o LEFT JOIN partner_purchases p ON o.region IS NOT DISTINCT FROM p.region
        AND transaction_datetime >= window_start AND transaction_datetime < window_end
        AND transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount::DOUBLE)
    GROUP BY ALL
)
SELECT d.region, d.window_start AS outage_start, d.window_end AS outage_end, transactions, failed_transactions,
    completed_sales, failed_amount, partner_transactions, partner_failed_transactions
FROM during d JOIN partner p ON d.region IS NOT DISTINCT FROM p.region AND d.window_start = p.window_start
