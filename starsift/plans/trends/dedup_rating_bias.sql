WITH kept AS (
    SELECT *, count(*) OVER same_text AS copies, ingest_seq = min(ingest_seq) OVER same_text AS is_first
    FROM (${current_reviews}) JOIN apps USING (app_id) WHERE content IS NOT NULL AND score BETWEEN 1 AND 5
    WINDOW same_text AS (PARTITION BY bank, content)
)
SELECT bank, count(*) AS reviews, count(DISTINCT content) AS distinct_texts, avg(score) AS rating_before,
    avg(score) FILTER (is_first) AS rating_after, first(content ORDER BY copies DESC, ingest_seq) AS top_text,
    max(copies) AS top_text_reviews
FROM kept GROUP BY bank
