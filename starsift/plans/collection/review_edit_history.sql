WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
        OR score IS DISTINCT FROM lag(score) OVER w AS starts
    FROM landed_reviews WINDOW w AS (PARTITION BY record_id ORDER BY fetched_at, ingest_seq)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY record_id ORDER BY fetched_at, ingest_seq)::INTEGER AS version
    FROM marked
)
SELECT record_id, version, content, score, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY record_id ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY record_id, version, content, score
