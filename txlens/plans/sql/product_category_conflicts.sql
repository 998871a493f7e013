-- Products of valid rows filed under more than one category.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
per AS (
    SELECT product_id, product_category, count(*) AS n FROM valid
    WHERE product_id IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, product_category ASC) AS rk,
           count(*) OVER (PARTITION BY product_id) AS categories,
           sum(n) OVER (PARTITION BY product_id) AS total
    FROM per
)
SELECT product_id, categories, product_category AS usual_category, n AS usual_rows,
       (total - n)::BIGINT AS other_rows
FROM ranked WHERE rk = 1 AND categories > 1
