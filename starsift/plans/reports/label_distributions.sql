SELECT dimension, category, count(*) AS reviews,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, min(review_id))::INTEGER AS position
FROM labelled_reviews UNPIVOT (category FOR dimension IN (sentiment_label, identified_theme))
GROUP BY dimension, category
