WITH cells AS (
    SELECT bank, month, strftime(day - INTERVAL 1 MONTH, '%Y-%m') AS month_before, identified_theme,
        count(*) AS reviews, avg(score) AS avg_sentiment
    FROM (${typed_reviews}) WHERE bank IS NOT NULL AND identified_theme IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, reviews / sum(reviews) OVER (PARTITION BY bank, month) AS share FROM cells
)
SELECT s.bank, s.month, s.identified_theme, s.reviews, s.share, s.avg_sentiment,
    CASE WHEN EXISTS (FROM cells WHERE bank = s.bank AND month = s.month_before)
        THEN s.share - coalesce(s0.share, 0) END AS share_change
FROM shares s
LEFT JOIN shares s0 ON s0.bank = s.bank AND s0.month = s.month_before AND s0.identified_theme = s.identified_theme
