WITH polar AS (
    SELECT *, if(sentiment_label = 'positive', 'driver', 'pain_point') AS kind,
        count(*) OVER (PARTITION BY bank, sentiment_label) AS of_kind
    FROM labelled_reviews WHERE bank IS NOT NULL AND sentiment_label IN ('positive', 'negative')
)
SELECT bank, kind,
    row_number() OVER (PARTITION BY bank, kind ORDER BY count(*) DESC, min(review_id))::INTEGER AS position,
    identified_theme, count(*) AS reviews, count(*) / of_kind AS share, avg(rating) AS avg_rating
FROM polar WHERE identified_theme <> 'General' GROUP BY bank, kind, identified_theme, of_kind
QUALIFY position <= 2
