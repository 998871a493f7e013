-- Every row of the export, unchanged.
SELECT user_id, product_id, product_category, transaction_datetime, purchase_amount, region, city,
       transaction_status
FROM purchases
