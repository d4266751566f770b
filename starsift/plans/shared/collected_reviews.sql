-- The newest English reviews of each app, de-duplicated and complete, with their place in collection order.
WITH latest AS (
    SELECT * FROM landed_reviews JOIN apps USING (app_id)
    WHERE lang = 'en' AND country IN ('et', 'us')
    QUALIFY row_number() OVER (
        PARTITION BY app_id, country, record_id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
), newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY app_id, country ORDER BY posted_at DESC NULLS LAST, record_id) AS recency
    FROM latest QUALIFY recency <= 500
), collected AS (
    SELECT *, row_number() OVER (ORDER BY app_order, app_id, country, recency) AS place
    FROM newest n
    WHERE country = 'et' OR (SELECT count(*) FROM newest WHERE app_id = n.app_id AND country = 'et') < 400
)
SELECT place, content AS review, score AS rating, posted_at::DATE AS date, bank, 'Google Play' AS source
FROM collected
QUALIFY place = min(place) OVER (PARTITION BY bank, content) AND content IS NOT NULL AND score IS NOT NULL
