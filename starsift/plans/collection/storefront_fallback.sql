WITH available AS (
    SELECT app_id, bank,
        least(count(DISTINCT record_id) FILTER (lang = 'en' AND country = 'et'), 500) AS primary_reviews,
        least(count(DISTINCT record_id) FILTER (lang = 'en' AND country = 'us'), 500) AS on_offer
    FROM apps LEFT JOIN landed_reviews USING (app_id) GROUP BY ALL
)
SELECT app_id, bank, primary_reviews, primary_reviews < 400 AS fallback_used,
    if(fallback_used, on_offer, 0) AS fallback_reviews, primary_reviews + fallback_reviews AS collected
FROM available
