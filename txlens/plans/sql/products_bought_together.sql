WITH items AS (
    SELECT DISTINCT user_id, transaction_datetime::DATE AS day, product_id
    FROM purchases
    WHERE transaction_status = 'Success' AND purchase_amount > 0 AND isfinite(purchase_amount)
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_datetime IS NOT NULL
),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, baskets,
       baskets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT user_id, day FROM items)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
