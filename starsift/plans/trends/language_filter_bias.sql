SELECT bank, count(*) FILTER (lang = 'en') AS english_reviews, count(*) FILTER (lang <> 'en') AS other_reviews,
    avg(score) FILTER (lang = 'en') AS english_rating, avg(score) FILTER (lang <> 'en') AS other_rating,
    english_rating - avg(score) AS bias
FROM (${current_reviews}) JOIN apps USING (app_id) WHERE score BETWEEN 1 AND 5 GROUP BY bank
