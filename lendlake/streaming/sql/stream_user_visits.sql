WITH marked AS (
    SELECT *,
        requested_at > lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at, seq)
            + INTERVAL 30 MINUTE AS starts_visit
    FROM (SELECT DISTINCT * FROM desk_requests WHERE user_id IS NOT NULL)
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY requested_at, seq)
            AS visit
    FROM marked
)
SELECT user_id, min(requested_at) AS visit_start, max(requested_at) AS visit_end,
    count(*) AS n_requests, count(*) FILTER (kind = 'checkout') AS n_checkouts
FROM numbered
GROUP BY user_id, visit
