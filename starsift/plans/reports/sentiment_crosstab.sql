SELECT bank,
    count(*) FILTER (sentiment_label = 'positive') AS positive,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral,
    count(*) FILTER (sentiment_label = 'negative') AS negative,
    count(*) - positive - neutral - negative AS other
FROM labelled_reviews WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY bank
