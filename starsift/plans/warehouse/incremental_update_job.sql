WITH clean AS (
    SELECT *, if(fetched_at < '2025-12-01', 1, 2) AS load_run, left(content, 2000) AS review_text
    FROM landed_reviews JOIN apps USING (app_id)
    JOIN (SELECT bank_name AS bank, min(bank_id) AS bank_id FROM (${seed_banks}) GROUP BY 1) USING (bank)
    WHERE lang = 'en'
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY load_run, bank, content)
        AND content IS NOT NULL AND score IS NOT NULL
), appended AS (
    SELECT *, ingest_seq AS id FROM clean ANTI JOIN stored_reviews USING (bank_id, review_text)
    QUALIFY row_number() OVER (PARTITION BY bank_id, review_text ORDER BY load_run, ingest_seq) = 1
), texts AS (
    SELECT id, content AS text FROM appended
)
SELECT (SELECT coalesce(max(review_id), 0) FROM stored_reviews)
        + row_number() OVER (ORDER BY load_run, id) AS review_id,
    load_run, bank_id, review_text, score AS rating, posted_at::DATE AS review_date, sentiment_label, sentiment_score,
    identified_theme, 'Google Play' AS source
FROM appended JOIN (${text_sentiment}) USING (id) JOIN (${text_built_in_themes}) USING (id)
