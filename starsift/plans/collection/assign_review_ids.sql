SELECT row_number() OVER (ORDER BY ingest_seq) AS review_id, ingest_seq, record_id
FROM landed_reviews WHERE content IS NOT NULL AND score IS NOT NULL
