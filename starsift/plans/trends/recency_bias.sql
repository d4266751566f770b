WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY posted_at DESC NULLS LAST, record_id) <= 500 AS is_new
    FROM (${current_reviews}) JOIN apps USING (app_id) WHERE score BETWEEN 1 AND 5
)
SELECT bank, count(*) AS reviews, avg(score) AS avg_rating, count(*) FILTER (is_new) AS newest_reviews,
    min(posted_at::DATE) FILTER (is_new) AS newest_since, avg(score) FILTER (is_new) AS newest_rating,
    newest_rating - avg_rating AS bias
FROM kept GROUP BY bank
