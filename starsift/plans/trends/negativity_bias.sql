WITH rated AS (
    SELECT bank, score, posted_at::DATE AS day, count(*) OVER (PARTITION BY bank, posted_at::DATE) AS that_day
    FROM (${current_reviews}) JOIN apps USING (app_id)
    WHERE score BETWEEN 1 AND 5 AND posted_at IS NOT NULL
)
SELECT bank, count(*) AS reviews, count(DISTINCT day) AS days, avg(score) AS rating_by_review,
    sum(score / that_day) / days AS rating_by_day, rating_by_review - rating_by_day AS bias
FROM rated GROUP BY bank
