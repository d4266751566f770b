SELECT record_id, ingest_seq, app_id, content, score, posted_at, fetched_at, first_fetched_at
FROM (${current_reviews})
JOIN (SELECT record_id, min(fetched_at) AS first_fetched_at FROM landed_reviews GROUP BY ALL) USING (record_id)
