-- The emphasis that punctuation gives each of texts(id, text).
SELECT id, least(exclamations, 4) * 0.292e0
    + CASE WHEN questions > 3 THEN 0.96e0 WHEN questions > 1 THEN questions * 0.18e0 ELSE 0 END AS emphasis
FROM (
    SELECT id, len(regexp_extract_all(coalesce(text, ''), '!')) AS exclamations,
        len(regexp_extract_all(coalesce(text, ''), '\?')) AS questions
    FROM texts
)
