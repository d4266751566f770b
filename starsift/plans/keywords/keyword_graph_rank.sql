WITH RECURSIVE texts AS (
    SELECT review_id AS id, bank, review AS text FROM labelled_reviews WHERE bank IS NOT NULL
), adjacent AS (
    SELECT bank, unnest([word, next_word]) AS source, unnest([next_word, word]) AS target
    FROM (${text_words}) JOIN texts USING (id) WHERE word <> next_word
), links AS (
    SELECT bank, source, target, count(*) / sum(count(*)) OVER (PARTITION BY bank, source) AS share
    FROM adjacent GROUP BY bank, source, target
), scores(iteration, bank, keyword, score) AS (
    SELECT DISTINCT 0, bank, source, 1e0 FROM links
    UNION ALL
    SELECT iteration + 1, links.bank, target, 0.15e0 + 0.85e0 * sum(score * share)
    FROM scores JOIN links ON links.bank = scores.bank AND source = keyword
    WHERE iteration < 20 GROUP BY iteration, links.bank, target
)
SELECT bank, row_number() OVER (PARTITION BY bank ORDER BY round(score, 6) DESC, keyword)::INTEGER AS position,
    keyword, score
FROM scores WHERE iteration = 20 QUALIFY position <= 10
