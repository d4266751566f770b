-- Each landed review as it was last fetched.
SELECT * FROM landed_reviews
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
