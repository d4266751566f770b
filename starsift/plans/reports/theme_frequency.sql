SELECT bank, identified_theme, count(*) AS reviews,
    row_number() OVER (PARTITION BY bank ORDER BY count(*) DESC, min(review_id))::INTEGER AS position
FROM labelled_reviews WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
