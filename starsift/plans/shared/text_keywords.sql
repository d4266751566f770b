-- The ten terms with the greatest summed TF-IDF weight for each bank in texts(id, bank, text).
SELECT bank, row_number() OVER (PARTITION BY bank ORDER BY round(score, 6) DESC, keyword)::INTEGER AS position,
    keyword, score
FROM (SELECT bank, term AS keyword, sum(weight) AS score FROM (${text_weights}) GROUP BY ALL)
QUALIFY position <= 10
