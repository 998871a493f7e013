WITH payments AS (
    SELECT * FROM purchases
    WHERE transaction_status IN ('Success', 'Failed') AND purchase_amount > 0 AND isfinite(purchase_amount)
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_datetime IS NOT NULL
),
judged AS (
    SELECT region, purchase_amount, EXISTS (
        SELECT 1 FROM payments s
        WHERE s.transaction_status = 'Success' AND s.user_id = f.user_id AND s.product_id = f.product_id
          AND s.transaction_datetime > f.transaction_datetime
          AND s.transaction_datetime <= f.transaction_datetime + INTERVAL 7 DAY
    ) AS recovered
    FROM payments f WHERE transaction_status = 'Failed'
)
SELECT region, count(*) AS failed_payments, count(*) FILTER (recovered) AS recovered_payments,
       ((count(*) FILTER (recovered) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS recovery_ratio,
       coalesce(sum(purchase_amount) FILTER (NOT recovered), 0) AS lost_amount
FROM judged GROUP BY region
