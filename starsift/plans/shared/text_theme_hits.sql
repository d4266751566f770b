-- For texts(id, text), the number of distinct keywords found of each theme in the user's dictionary.
SELECT id, theme, priority, count(DISTINCT keyword) AS hits
FROM texts
JOIN (SELECT theme, keyword, min(priority) OVER (PARTITION BY theme) AS priority FROM themes)
    ON contains(lower(text), keyword)
GROUP BY ALL
