-- Sets grow by one larger product at a time, with the buyers who own them.
WITH RECURSIVE owned AS (
    SELECT DISTINCT user_id, product_id
    FROM purchases
    WHERE transaction_status = 'Success' AND purchase_amount > 0 AND isfinite(purchase_amount)
        AND user_id IS NOT NULL AND product_id IS NOT NULL
), needed AS (
    SELECT count(DISTINCT user_id) AS n, greatest(10, 0.001 * count(DISTINCT user_id)) AS least
    FROM owned
), common AS (
    SELECT user_id, product_id
    FROM owned
    WHERE product_id IN (SELECT product_id FROM owned GROUP BY product_id HAVING count(*) >= (SELECT least FROM needed))
), sets AS (
    SELECT [product_id] AS products, list(user_id) AS buyers
    FROM common
    GROUP BY product_id
    UNION ALL
    SELECT products, buyers
    FROM (
        SELECT list_append(s.products, c.product_id) AS products, list(c.user_id) AS buyers
        FROM (SELECT products, unnest(buyers) AS user_id FROM sets) s
            JOIN common c ON c.user_id = s.user_id AND c.product_id > s.products[-1]
        GROUP BY s.products, c.product_id
    )
    WHERE len(buyers) >= (SELECT least FROM needed)
)
SELECT products, len(buyers)::BIGINT AS buyers, len(buyers) / n AS support
FROM sets, needed
WHERE len(products) >= 3
