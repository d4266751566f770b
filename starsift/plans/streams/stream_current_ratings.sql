SELECT app_id, count(*) AS reviews, count(*) FILTER (score = 1) AS stars_1, count(*) FILTER (score = 2) AS stars_2,
    count(*) FILTER (score = 3) AS stars_3, count(*) FILTER (score = 4) AS stars_4,
    count(*) FILTER (score = 5) AS stars_5, avg(score) AS avg_rating
FROM (${current_reviews}) WHERE score BETWEEN 1 AND 5 GROUP BY app_id
