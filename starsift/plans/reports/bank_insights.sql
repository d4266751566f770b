WITH leaders AS (
    SELECT bank, list(identified_theme ORDER BY position) AS names, list(reviews ORDER BY position) AS counts
    FROM (${theme_frequency}) WHERE position <= 3 GROUP BY bank
)
SELECT bank, count(*) AS total_reviews, round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
    count(*) FILTER (sentiment_label = 'positive') AS positive,
    count(*) FILTER (sentiment_label = 'negative') AS negative,
    round_even(positive / total_reviews * 100 * 10, 0) / 10 AS pct_positive,
    round_even(negative / total_reviews * 100 * 10, 0) / 10 AS pct_negative,
    coalesce(names, []) AS top_themes, coalesce(counts, []) AS top_theme_counts
FROM labelled_reviews LEFT JOIN leaders USING (bank) WHERE bank IS NOT NULL GROUP BY bank, names, counts
