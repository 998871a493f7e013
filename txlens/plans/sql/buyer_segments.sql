WITH once AS (
    SELECT DISTINCT *
    FROM purchases
    WHERE transaction_status = 'Success' AND purchase_amount > 0 AND isfinite(purchase_amount)
        AND user_id IS NOT NULL AND transaction_datetime IS NOT NULL
), buyers AS (
    SELECT user_id, max(transaction_datetime) AS last_purchase, count(*) AS purchases,
        round(sum(purchase_amount::DECIMAL(30, 6)), 2)::DOUBLE AS spent
    FROM once
    GROUP BY user_id
), ranked AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER (ORDER BY last_purchase) AS r, count(*) OVER (ORDER BY purchases) AS f,
        count(*) OVER (ORDER BY spent) AS m
    FROM buyers
)
SELECT user_id, last_purchase, purchases, spent, (5 * r + n - 1) // n AS recency_score,
    (5 * f + n - 1) // n AS frequency_score, (5 * m + n - 1) // n AS spend_score
FROM ranked
