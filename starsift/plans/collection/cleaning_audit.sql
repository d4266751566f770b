WITH marked AS (
    SELECT *, ingest_seq = min(ingest_seq) OVER (PARTITION BY bank, content) AS is_first
    FROM landed_reviews JOIN apps USING (app_id) WHERE lang = 'en'
)
SELECT bank, count(*) AS rows_before, count(*) FILTER (NOT is_first) AS duplicates,
    count(*) FILTER (is_first AND content IS NULL) AS missing_reviews,
    count(*) FILTER (is_first AND score IS NULL) AS missing_ratings,
    count(*) FILTER (is_first AND content IS NOT NULL AND score IS NOT NULL) AS rows_after
FROM marked GROUP BY bank
