-- The partner export in the contract's columns and types, with its outcome.
WITH conformed AS (
    SELECT TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(product_id AS INTEGER) AS product_id,
           product_category, transaction_datetime, CAST(purchase_amount AS DOUBLE) AS purchase_amount,
           region, CAST(NULL AS VARCHAR) AS city, transaction_status
    FROM partner_purchases
)
SELECT *,
       CASE WHEN coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false)
                 AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
            THEN 'curated' ELSE 'rejected' END AS outcome
FROM conformed
