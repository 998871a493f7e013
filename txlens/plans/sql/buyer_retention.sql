WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', transaction_datetime)::DATE AS month
    FROM purchases
    WHERE transaction_status = 'Success' AND purchase_amount > 0 AND isfinite(purchase_amount)
      AND user_id IS NOT NULL AND transaction_datetime IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(*) AS buyers, count(*) / any_value(size)::DOUBLE AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
