WITH complaints AS (
    SELECT DISTINCT app_id, record_id, posted_at FROM landed_reviews WHERE score IN (1, 2) AND posted_at IS NOT NULL
), gaps AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY app_id ORDER BY posted_at) + INTERVAL 60 MINUTES AS gap
    FROM complaints
), bursts AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY app_id ORDER BY posted_at) AS burst FROM gaps
)
SELECT app_id, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS complaints
FROM bursts GROUP BY app_id, burst HAVING count(*) >= 2
