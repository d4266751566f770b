SELECT bank, month, count(*) AS reviews, count(*) FILTER (sentiment_label = 'positive') AS positive,
    count(*) FILTER (sentiment_label = 'negative') AS negative, avg(score) AS avg_sentiment
FROM (${typed_reviews}) WHERE bank IS NOT NULL AND day IS NOT NULL GROUP BY ALL
