WITH texts AS (
    SELECT review_id AS id, review AS text, sentiment_label AS label, identified_theme AS theme_given
    FROM labelled_reviews WHERE review IS NOT NULL
), pairs(dimension, rated, computed) AS (
    SELECT 'sentiment_label', label, sentiment_label FROM texts JOIN (${text_sentiment}) USING (id)
    UNION ALL
    SELECT 'identified_theme', theme_given, identified_theme FROM texts JOIN (${text_built_in_themes}) USING (id)
)
SELECT dimension, rated, computed, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension, rated) AS share
FROM pairs WHERE rated IS NOT NULL GROUP BY dimension, rated, computed
