WITH counted AS (
    SELECT DISTINCT record_id, app_id, posted_at, score FROM landed_reviews
    WHERE score BETWEEN 1 AND 5 AND fetched_at <= posted_at + INTERVAL 168 HOURS
)
SELECT app_id, posted_at::DATE AS day, count(*) AS reviews, count(*) FILTER (score <= 2) AS low_star,
    avg(score) AS avg_rating
FROM counted GROUP BY ALL
