-- Partner rows that repeat a row of the main export, per channel and region.
WITH p AS (
    SELECT channel, region, TRY_CAST(user_id AS INTEGER) AS u, TRY_CAST(product_id AS INTEGER) AS pr,
           transaction_datetime AS t, TRY_CAST(round(CAST(purchase_amount AS DOUBLE) * 100) AS BIGINT) AS c
    FROM partner_purchases
),
q AS (
    SELECT DISTINCT user_id AS u, product_id AS pr, transaction_datetime AS t,
           TRY_CAST(round(purchase_amount * 100) AS BIGINT) AS c
    FROM purchases
    WHERE isfinite(purchase_amount)
)
SELECT channel, region, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM q WHERE q.u = p.u AND q.pr = p.pr AND q.t = p.t AND q.c = p.c)) AS overlapping_rows,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM q WHERE q.u = p.u AND q.pr = p.pr AND q.t = p.t AND q.c = p.c)) / count(*) AS overlap_share
FROM p
GROUP BY channel, region
