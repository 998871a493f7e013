WITH export AS (
    SELECT DISTINCT user_id, product_id, round(purchase_amount * 100) AS cents, transaction_datetime AS stamped
    FROM purchases
    WHERE transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount::DOUBLE)
), partner AS (
    SELECT row_number() OVER () AS number, *
    FROM partner_purchases
    WHERE transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount::DOUBLE)
), nearest AS (
    SELECT number, arg_min(stamped, (abs(epoch_us(stamped) - epoch_us(transaction_datetime)), stamped)) AS matched_datetime
    FROM partner JOIN export USING (user_id, product_id)
    WHERE cents = round(purchase_amount * 100) AND abs(epoch_us(stamped) - epoch_us(transaction_datetime)) <= 86400000000
    GROUP BY number
)
SELECT user_id, product_id, transaction_datetime, purchase_amount, region, channel, matched_datetime,
    (epoch_us(matched_datetime) - epoch_us(transaction_datetime)) / 1e6 AS seconds_apart
FROM partner LEFT JOIN nearest USING (number)
