WITH unlabelled AS (
    SELECT review_id, bank_id, coalesce(review_text, '') AS id FROM stored_reviews WHERE sentiment_label IS NULL
), texts AS (
    SELECT DISTINCT id, id AS text FROM unlabelled
)
SELECT review_id, bank_id, sentiment_label, sentiment_score, identified_theme
FROM unlabelled JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
