WITH texts AS (SELECT row_number() OVER (ORDER BY record_seq) AS id, review AS text, * FROM (${csv_scan}))
SELECT id AS review_id, rating, bank, cleaned_review, sentiment_score, sentiment_label,
    core_theme AS identified_theme
FROM texts
JOIN (${text_lemmas}) USING (id) JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
