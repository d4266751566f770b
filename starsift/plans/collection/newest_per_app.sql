WITH latest AS (
    SELECT * FROM landed_reviews
    QUALIFY row_number() OVER (
        PARTITION BY app_id, lang, country, record_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
)
SELECT app_id, lang, country,
    row_number() OVER (
        PARTITION BY app_id, lang, country ORDER BY posted_at DESC NULLS LAST, record_id)::INTEGER AS position,
    record_id, content, score, posted_at
FROM latest QUALIFY position <= 500
