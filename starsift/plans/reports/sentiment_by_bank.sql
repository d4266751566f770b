SELECT bank, count(*) AS reviews, count(score) AS scored, avg(score) AS avg_sentiment
FROM (${typed_reviews}) WHERE bank IS NOT NULL GROUP BY bank
