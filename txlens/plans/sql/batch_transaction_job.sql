-- Row counts of the six datasets a whole run writes.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT 'curated' AS dataset, count(*) AS rows FROM valid
UNION ALL
SELECT 'rejected', (SELECT count(*) FROM purchases) - (SELECT count(*) FROM valid)
UNION ALL
SELECT 'sales_by_region', count(DISTINCT coalesce(region, chr(0) || 'null')) FROM valid
UNION ALL
SELECT 'top_products', least(10, (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category FROM valid)))
UNION ALL
SELECT 'failed_ratio', count(DISTINCT coalesce(region, chr(0) || 'null')) FROM valid
UNION ALL
SELECT 'failed_by_interval', count(*) FROM (
    SELECT DISTINCT region, epoch_us(transaction_datetime) // 3600000000
    FROM valid WHERE transaction_status = 'Failed' AND transaction_datetime IS NOT NULL
)
