WITH texts AS (SELECT ingest_seq AS id, content AS text FROM landed_reviews)
SELECT id AS ingest_seq, identified_theme, core_theme FROM (${text_built_in_themes})
