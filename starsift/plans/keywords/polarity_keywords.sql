WITH texts AS (
    SELECT review_id AS id, review AS text, bank, sentiment_label,
        count(*) OVER (PARTITION BY bank, sentiment_label) AS own, count(*) OVER (PARTITION BY bank) - own AS other
    FROM labelled_reviews
    WHERE bank IS NOT NULL AND review IS NOT NULL AND sentiment_label IN ('positive', 'negative')
), counts AS (
    SELECT bank, sentiment_label, term, own, other, count(*) AS reviews
    FROM (${text_terms}) JOIN texts USING (id) WHERE other > 0 GROUP BY ALL
), gaps AS (
    SELECT *, reviews * other - (sum(reviews) OVER (PARTITION BY bank, term) - reviews) * own AS excess FROM counts
)
SELECT bank, sentiment_label,
    row_number() OVER (PARTITION BY bank, sentiment_label ORDER BY excess DESC, term)::INTEGER AS position,
    term, reviews, excess / (own * other) AS gap
FROM gaps WHERE excess > 0 QUALIFY position <= 10
