-- The rejected rows of all drops; below 64 MB they fit into one file.
SELECT *, 1 AS file_no
FROM purchase_drops
WHERE NOT coalesce(transaction_status IN ('Success', 'Failed', 'Pending') AND purchase_amount > 0 AND isfinite(purchase_amount::DOUBLE), false)
