SELECT ingest_seq, bank, content AS review, score AS rating, posted_at::DATE AS date,
    count(*) OVER same_text AS copies
FROM landed_reviews JOIN apps USING (app_id) WHERE lang = 'en' AND content IS NOT NULL
WINDOW same_text AS (PARTITION BY bank, content)
QUALIFY ingest_seq = min(ingest_seq) OVER same_text AND score IS NOT NULL
