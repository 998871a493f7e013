-- Ingested, valid and rejected rows of the export.
SELECT count(*) AS ingested,
       count(*) FILTER (WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)) AS valid,
       count(*) FILTER (WHERE NOT (coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false))) AS rejected
FROM purchases
