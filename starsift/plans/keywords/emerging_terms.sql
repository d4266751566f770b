WITH texts AS (
    SELECT review_id AS id, review AS text, bank, month, strftime(day - INTERVAL 1 MONTH, '%Y-%m') AS month_before
    FROM (${typed_reviews})
    WHERE bank IS NOT NULL AND review IS NOT NULL AND sentiment_label = 'negative' AND day IS NOT NULL
), sizes AS (
    SELECT bank, month, count(*) AS size FROM texts GROUP BY ALL
), counts AS (
    SELECT bank, month, month_before, word, count(DISTINCT id) AS reviews
    FROM (${text_words}) JOIN texts USING (id) GROUP BY ALL
), rises AS (
    SELECT c.*, (c.reviews * s0.size - coalesce(c0.reviews, 0) * s.size) / (s.size * s0.size) AS rise
    FROM counts c
    JOIN sizes s ON s.bank = c.bank AND s.month = c.month
    JOIN sizes s0 ON s0.bank = c.bank AND s0.month = c.month_before
    LEFT JOIN counts c0 ON c0.bank = c.bank AND c0.month = c.month_before AND c0.word = c.word
)
SELECT bank, month, row_number() OVER (PARTITION BY bank, month ORDER BY rise DESC, word)::INTEGER AS position,
    word, reviews, rise
FROM rises WHERE rise > 0 QUALIFY position <= 5
