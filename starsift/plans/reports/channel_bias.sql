WITH known AS (
    SELECT *, avg(rating) OVER (PARTITION BY bank) AS bank_rating, avg(score) OVER (PARTITION BY bank) AS bank_score
    FROM (${typed_reviews}) WHERE bank IS NOT NULL AND source IS NOT NULL
)
SELECT bank, source, count(*) AS reviews, avg(rating) AS avg_rating, avg(rating - bank_rating) AS rating_bias,
    avg(score) AS avg_sentiment, avg(score - bank_score) AS sentiment_bias
FROM known GROUP BY ALL
