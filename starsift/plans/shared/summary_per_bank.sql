-- The bank summary of analysed(review_id, bank, review, rating, score, sentiment_label, identified_theme).
WITH top_themes AS (
    SELECT bank, identified_theme AS top_theme FROM analysed WHERE identified_theme IS NOT NULL
    GROUP BY bank, identified_theme
    QUALIFY row_number() OVER (PARTITION BY bank ORDER BY count(*) DESC, min(review_id)) = 1
)
SELECT bank, count(review) AS total_reviews,
    round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
    round_even(avg(score) * 100, 0) / 100 AS avg_sentiment,
    round_even(count(*) FILTER (sentiment_label = 'positive') / count(*) * 100 * 100, 0) / 100 AS pct_positive,
    round_even(count(*) FILTER (sentiment_label = 'negative') / count(*) * 100 * 100, 0) / 100 AS pct_negative,
    top_theme
FROM analysed LEFT JOIN top_themes USING (bank) WHERE bank IS NOT NULL GROUP BY bank, top_theme
