SELECT rating, count(*) AS reviews, count(score) AS scored, avg(score) AS avg_sentiment
FROM (${typed_reviews}) WHERE rating IS NOT NULL GROUP BY rating
