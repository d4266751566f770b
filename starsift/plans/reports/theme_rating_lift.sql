WITH cells AS (
    SELECT bank, identified_theme, rating, count(*) AS reviews FROM labelled_reviews
    WHERE bank IS NOT NULL AND identified_theme IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY bank, rating) AS share,
    share / (sum(reviews) OVER (PARTITION BY bank, identified_theme) / sum(reviews) OVER (PARTITION BY bank)) AS lift
FROM cells
