WITH classed AS (
    SELECT hundredths, sign(rating - 3) AS by_stars,
        (sentiment_score >= hundredths / 100)::INTEGER - (sentiment_score <= -hundredths / 100)::INTEGER AS by_score
    FROM generate_series(1, 50) cut_offs(hundredths)
    LEFT JOIN labelled_reviews ON rating BETWEEN 1 AND 5 AND isfinite(sentiment_score)
)
SELECT hundredths::INTEGER AS hundredths, count(*) FILTER (by_score = 1) AS positive,
    count(*) FILTER (by_score = 0) AS neutral, count(*) FILTER (by_score = -1) AS negative,
    avg((by_score = by_stars)::INTEGER) AS agreement
FROM classed GROUP BY ALL
