WITH steps AS (
    SELECT v.user_id, c.ts AS clicked, p.ts AS purchased_at
    FROM events v
    JOIN events c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
    LEFT JOIN events p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
    WHERE v.event_type = 'view'
), reached AS (
    SELECT user_id, min(purchased_at) AS purchased_at
    FROM steps
    GROUP BY user_id
)
SELECT e.user_id,
    CASE WHEN any_value(r.purchased_at) IS NOT NULL THEN 3 WHEN any_value(r.user_id) IS NOT NULL THEN 2
        WHEN bool_or(e.event_type = 'view' AND e.ts IS NOT NULL) THEN 1 ELSE 0 END AS steps_reached,
    any_value(r.purchased_at) AS purchased_at
FROM events e LEFT JOIN reached r USING (user_id)
WHERE e.user_id IS NOT NULL
GROUP BY e.user_id
