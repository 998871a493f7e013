-- Regions flagged by threshold 0.85, mean + 2.5 deviations, and the 95th percentile.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
rates AS (
    SELECT region, count(*) AS total_transactions,
           count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_transactions,
           CAST((20000 * count(*) FILTER (WHERE transaction_status = 'Failed') + count(*)) // (2 * count(*)) AS DOUBLE)
               / 10000 AS failed_ratio
    FROM valid GROUP BY region
),
stats AS (
    SELECT CASE WHEN count(*) <= 1 OR min(failed_ratio) = max(failed_ratio) THEN min(failed_ratio)
                ELSE avg(failed_ratio) + 2.5 * stddev_samp(failed_ratio) END AS bound,
           (SELECT min(r.failed_ratio) FROM rates r
            WHERE (SELECT count(*) FROM rates r2 WHERE r2.failed_ratio <= r.failed_ratio)
                  >= 0.95 * (SELECT count(*) FROM rates)) AS cutoff
    FROM rates
)
SELECT 'threshold' AS detector, rates.* FROM rates WHERE failed_ratio >= 0.85
UNION ALL
SELECT 'stddev', rates.* FROM rates, stats WHERE failed_ratio >= stats.bound
UNION ALL
SELECT 'percentile', rates.* FROM rates, stats WHERE failed_ratio >= stats.cutoff
