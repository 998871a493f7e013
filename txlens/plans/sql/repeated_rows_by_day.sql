-- Exact repeats in the export per region and UTC day.
WITH copies AS (
    SELECT region, transaction_datetime, count(*) AS n
    FROM purchases
    GROUP BY user_id, product_id, product_category, transaction_datetime, purchase_amount, region, city,
             transaction_status
)
SELECT region, to_timestamp((epoch_us(transaction_datetime) // 86400000000) * 86400) AS day_start,
       sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows
FROM copies
GROUP BY ALL
