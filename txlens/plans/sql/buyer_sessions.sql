WITH ordered AS (
    SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS begins
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM ordered
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
