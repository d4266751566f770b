WITH texts AS (
    SELECT ingest_seq AS id, content AS text, bank, count(*) OVER (PARTITION BY bank) AS bank_reviews
    FROM (${current_reviews}) JOIN apps USING (app_id) WHERE content IS NOT NULL
), mentions AS (
    SELECT id, bank, bank_reviews, theme, count(*) OVER (PARTITION BY bank, theme) AS theme_reviews
    FROM (${text_theme_hits}) JOIN texts USING (id)
)
SELECT a.bank, a.theme AS theme_a, b.theme AS theme_b, count(*) AS both_reviews,
    count(*) * any_value(a.bank_reviews / (a.theme_reviews * b.theme_reviews)) AS lift
FROM mentions a JOIN mentions b ON a.id = b.id AND a.theme < b.theme GROUP BY ALL
