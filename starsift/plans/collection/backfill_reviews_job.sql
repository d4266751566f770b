SELECT ingest_seq, content AS review, score AS rating, posted_at::DATE AS date, bank, 'Google Play' AS source
FROM landed_reviews JOIN apps USING (app_id)
WHERE lang = 'en'
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY bank, content)
    AND content IS NOT NULL AND score IS NOT NULL
