WITH daily AS (
    SELECT app_id, posted_at::DATE AS day, count(*) AS reviews, sum(score) AS stars
    FROM (${current_reviews}) WHERE score BETWEEN 1 AND 5 AND posted_at IS NOT NULL GROUP BY ALL
)
SELECT app_id, day, reviews, (sum(reviews) OVER recent)::BIGINT AS reviews_30d,
    sum(stars) OVER recent / sum(reviews) OVER recent AS avg_rating_30d,
    sum(stars) OVER to_date / sum(reviews) OVER to_date AS avg_rating_to_date
FROM daily
WINDOW recent AS (PARTITION BY app_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW),
    to_date AS (PARTITION BY app_id ORDER BY day)
