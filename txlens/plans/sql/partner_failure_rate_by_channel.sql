-- Failure ratio of the partner's valid rows per sales channel.
WITH valid AS (
    SELECT * FROM partner_purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false)
      AND coalesce(isfinite(CAST(purchase_amount AS DOUBLE)) AND purchase_amount > 0, false)
)
SELECT channel, count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_transactions,
       CAST((20000 * count(*) FILTER (WHERE transaction_status = 'Failed') + count(*)) // (2 * count(*)) AS DOUBLE)
           / 10000 AS failed_ratio
FROM valid GROUP BY channel
