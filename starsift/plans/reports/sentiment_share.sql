WITH segments(place, label, display_label) AS (
    VALUES (1, 'positive', 'Positive'), (2, 'neutral', 'Neutral'), (3, 'negative', 'Negative')
), counts AS (
    SELECT bank, place, label, display_label, count(*) FILTER (sentiment_label = label) AS reviews,
        100 * reviews / count(*) AS pct
    FROM labelled_reviews, segments WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL
    GROUP BY bank, place, label, display_label
)
SELECT bank, label AS sentiment_label, display_label, reviews, pct,
    coalesce(sum(reviews) OVER below, 0)::BIGINT AS reviews_base, coalesce(sum(pct) OVER below, 0) AS pct_base
FROM counts WINDOW below AS (PARTITION BY bank ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
