-- Size, total and failure share of the first 1000 valid rows in a fixed order.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
sample AS (
    SELECT * FROM valid
    ORDER BY transaction_datetime NULLS FIRST, user_id NULLS FIRST, product_id NULLS FIRST,
             purchase_amount NULLS FIRST, product_category NULLS FIRST, region NULLS FIRST,
             city NULLS FIRST, transaction_status NULLS FIRST
    LIMIT 1000
)
SELECT count(*) AS sample_rows, sum(purchase_amount) AS total_amount,
       avg(CASE WHEN transaction_status = 'Failed' THEN 1.0 ELSE 0.0 END)::DOUBLE AS failed_ratio
FROM sample
