-- The sentiment score and label of each of texts(id, text).
WITH opinions AS (
    SELECT id, position, first(coalesce(valence, 0)) OVER (PARTITION BY id, token ORDER BY position) AS valence
    FROM (${text_tokens}) LEFT JOIN (${text_valences}) USING (id, position, token)
), contrasts AS (
    SELECT id, min(position) AS but FROM (${text_tokens}) WHERE lower(token) = 'but' GROUP BY id
), sums AS (
    SELECT id, sum(valence * CASE WHEN position < but THEN 0.5 WHEN position > but THEN 1.5 ELSE 1 END) AS total
    FROM opinions LEFT JOIN contrasts USING (id) GROUP BY id
), stressed AS (
    SELECT id, CASE WHEN abs(total) > 1e-9 THEN total + sign(total) * emphasis ELSE 0 END AS s
    FROM (${text_emphasis}) LEFT JOIN sums USING (id)
)
SELECT id, round(s / sqrt(s * s + 15), 4) AS sentiment_score,
    CASE WHEN sentiment_score >= 0.05 THEN 'positive' WHEN sentiment_score <= -0.05 THEN 'negative'
        ELSE 'neutral' END AS sentiment_label
FROM stressed
