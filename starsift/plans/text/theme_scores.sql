WITH texts AS (SELECT ingest_seq AS id, content AS text FROM landed_reviews)
SELECT id AS ingest_seq, coalesce(h.theme, 'General') AS theme, coalesce(h.hits, 0)::INTEGER AS hits,
    row_number() OVER (PARTITION BY id ORDER BY h.hits DESC, priority, h.theme) = 1 AS is_best
FROM texts LEFT JOIN (${text_theme_hits}) h USING (id)
