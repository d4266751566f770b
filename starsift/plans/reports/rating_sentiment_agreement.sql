WITH ranked AS (
    SELECT bank, rating, sentiment_score AS score,
        rank() OVER (PARTITION BY bank ORDER BY rating)
            + (count(*) OVER (PARTITION BY bank, rating) - 1) / 2 AS rating_rank,
        rank() OVER (PARTITION BY bank ORDER BY sentiment_score)
            + (count(*) OVER (PARTITION BY bank, sentiment_score) - 1) / 2 AS score_rank
    FROM labelled_reviews WHERE bank IS NOT NULL AND rating BETWEEN 1 AND 5 AND isfinite(sentiment_score)
), measured AS (
    SELECT bank, count(*) AS reviews, min(rating) < max(rating) AND min(score) < max(score) AS varies,
        corr(rating, score) AS of_values, corr(rating_rank, score_rank) AS of_ranks,
        count(*) FILTER (rating >= 4 AND score <= -0.05) AS high_stars_negative,
        count(*) FILTER (rating <= 2 AND score >= 0.05) AS low_stars_positive
    FROM ranked GROUP BY bank
)
SELECT bank, reviews,
    CASE WHEN varies THEN if(abs(of_values) <= 1e-12, 0, of_values) END AS pearson,
    CASE WHEN varies THEN if(abs(of_ranks) <= 1e-12, 0, of_ranks) END AS spearman,
    high_stars_negative, low_stars_positive
FROM measured
