WITH RECURSIVE kept AS (
    SELECT app_id, reviewer_id, score FROM (${current_reviews}) WHERE score BETWEEN 1 AND 5
), estimates(iteration, app_id, quality) AS (
    SELECT 0, app_id, avg(score) FROM kept GROUP BY app_id
    UNION ALL
    SELECT iteration + 1, app_id, avg(score - if(reviewer_id IS NULL, 0, bias))
    FROM (
        SELECT *, sum(score - quality) OVER person / (count(*) OVER person + 2) AS bias
        FROM kept JOIN estimates USING (app_id) WHERE iteration < 10 WINDOW person AS (PARTITION BY reviewer_id)
    ) GROUP BY iteration, app_id
)
SELECT app_id, count(*) AS reviews, avg(score) AS raw_rating, quality AS adjusted_rating
FROM kept JOIN estimates USING (app_id) WHERE iteration = 10 GROUP BY ALL
