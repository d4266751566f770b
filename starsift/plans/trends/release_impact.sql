WITH releases AS (
    SELECT app_id, app_version, count(*) AS reviews, avg(score) AS avg_rating,
        avg((score <= 2)::INTEGER) AS low_star_share
    FROM (${current_reviews})
    WHERE score BETWEEN 1 AND 5 AND regexp_full_match(app_version, '\d{1,9}\.\d{1,9}\.\d{1,9}') GROUP BY ALL
)
SELECT *, lag(app_version) OVER w AS previous_version, avg_rating - lag(avg_rating) OVER w AS rating_change
FROM releases WINDOW w AS (PARTITION BY app_id ORDER BY string_split(app_version, '.')::INTEGER[], app_version)
