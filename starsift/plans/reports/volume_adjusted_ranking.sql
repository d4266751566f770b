WITH shares AS (
    SELECT bank, count(*) AS n, avg((sentiment_label = 'positive')::INTEGER) AS p, 1.96e0 AS z
    FROM labelled_reviews WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY bank
), intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM shares
)
SELECT bank, n AS reviews, p AS positive_share,
    if(p = 0, 0, centre - margin) AS share_low, if(p = 1, 1, centre + margin) AS share_high,
    row_number() OVER (ORDER BY share_low DESC, bank)::INTEGER AS position
FROM intervals
