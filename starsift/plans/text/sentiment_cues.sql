WITH texts AS (SELECT ingest_seq AS id, content AS text FROM landed_reviews)
SELECT id AS ingest_seq, coalesce(string_agg(token, ' ' ORDER BY position), '') AS tokens,
    (count(*) FILTER (t.shouted))::INTEGER AS shouted, emphasis
FROM (${text_emphasis}) LEFT JOIN (${text_tokens}) t USING (id) GROUP BY id, emphasis
