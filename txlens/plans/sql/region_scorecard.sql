-- Sales, counts, failure ratio and outcome shares per region.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
)
SELECT region,
       sum(purchase_amount) AS total_sales,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_transactions,
       CAST((20000 * count(*) FILTER (WHERE transaction_status = 'Failed') + count(*)) // (2 * count(*)) AS DOUBLE)
           / 10000 AS failed_ratio,
       count(*) FILTER (WHERE transaction_status = 'Success') / count(*) AS success_share,
       count(*) FILTER (WHERE transaction_status = 'Pending') / count(*) AS pending_share
FROM valid GROUP BY region
