-- Whole-table totals of valid rows against sums of the per-region tables.
WITH valid AS (
    SELECT * FROM purchases
    WHERE coalesce(transaction_status IN ('Success', 'Failed', 'Pending'), false) AND coalesce(isfinite(purchase_amount) AND purchase_amount > 0, false)
),
sales AS (SELECT region, sum(purchase_amount) AS total_sales FROM valid GROUP BY region),
rates AS (
    SELECT region, count(*) AS total_transactions,
           count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_transactions
    FROM valid GROUP BY region
),
pairs AS (
    SELECT 'rows' AS "check", (SELECT count(*) FROM valid)::DOUBLE AS expected,
           coalesce((SELECT sum(total_transactions) FROM rates), 0)::DOUBLE AS actual
    UNION ALL
    SELECT 'failures', (SELECT count(*) FILTER (WHERE transaction_status = 'Failed') FROM valid)::DOUBLE,
           coalesce((SELECT sum(failed_transactions) FROM rates), 0)::DOUBLE
    UNION ALL
    SELECT 'amount', coalesce((SELECT sum(purchase_amount) FROM valid), 0)::DOUBLE,
           coalesce((SELECT sum(total_sales) FROM sales), 0)::DOUBLE
)
SELECT "check", expected, actual, abs(expected - actual) <= 1e-9 * greatest(1.0, abs(expected)) AS matches
FROM pairs
