WITH valid AS (
    SELECT row_number() OVER () AS number, *
    FROM purchases
    WHERE transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount)
        AND user_id IS NOT NULL AND transaction_datetime IS NOT NULL AND city IS NOT NULL
), others AS (
    SELECT a.number, count(DISTINCT b.city) AS other_cities
    FROM valid a JOIN valid b ON a.user_id = b.user_id AND a.city <> b.city
        AND abs(epoch_us(a.transaction_datetime) - epoch_us(b.transaction_datetime)) <= 3600000000
    GROUP BY a.number
)
SELECT valid.* EXCLUDE (number), other_cities
FROM valid JOIN others USING (number)
