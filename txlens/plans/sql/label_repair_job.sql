WITH trimmed AS (
    SELECT *, trim(region, ' ') AS spelling, trim(transaction_status, ' ') AS status,
           translate(trim(region, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM purchases
),
chosen AS (
    SELECT folded, spelling FROM trimmed WHERE folded IS NOT NULL GROUP BY folded, spelling
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, encode(spelling)) = 1
),
repaired AS (
    SELECT user_id, product_id, product_category, transaction_datetime, purchase_amount, c.spelling AS region, city,
           CASE WHEN status ILIKE 'success' THEN 'Success' WHEN status ILIKE 'failed' THEN 'Failed'
                WHEN status ILIKE 'pending' THEN 'Pending' ELSE transaction_status END AS transaction_status
    FROM trimmed LEFT JOIN chosen c USING (folded)
)
SELECT *, CASE WHEN transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0
               AND isfinite(purchase_amount) THEN 'curated' ELSE 'rejected' END AS outcome
FROM repaired
