SELECT grouping(bank, month, identified_theme)::INTEGER AS level, bank, month, identified_theme,
    count(*) AS reviews, count(*) FILTER (sentiment_label = 'negative') AS negative,
    avg(rating) AS avg_rating, avg(score) AS avg_sentiment
FROM (${typed_reviews}) GROUP BY CUBE (bank, month, identified_theme) HAVING count(*) > 0
