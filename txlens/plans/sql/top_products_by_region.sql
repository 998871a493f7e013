-- Ten best-selling (product, category) groups within each region.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
totals AS (
    SELECT region, product_id, product_category, count(*) AS units_sold, sum(purchase_amount) AS revenue
    FROM valid GROUP BY region, product_id, product_category
)
SELECT region, product_id, product_category, units_sold, revenue,
       CAST(row_number() OVER (PARTITION BY region ORDER BY units_sold DESC, revenue DESC,
                               product_id ASC NULLS LAST, product_category ASC NULLS LAST) AS INTEGER)
           AS rank_in_region
FROM totals
QUALIFY rank_in_region <= 10
