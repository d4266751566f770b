WITH texts AS (
    SELECT row_number() OVER (ORDER BY record_seq) AS id, review AS text, *
    FROM (${csv_scan}) WHERE review IS NOT NULL AND rating IS NOT NULL
)
SELECT id AS review_id, review, rating, date, bank, source, sentiment_label, sentiment_score, identified_theme
FROM texts JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
