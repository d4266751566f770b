WITH texts AS (
    SELECT ingest_seq AS id, content AS text, bank, score AS rating, posted_at::DATE AS date
    FROM landed_reviews JOIN apps USING (app_id) WHERE lang = 'en' AND content IS NOT NULL AND score IS NOT NULL
)
SELECT id AS ingest_seq, bank, rating, date, sentiment_score, sentiment_label, identified_theme
FROM texts JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
