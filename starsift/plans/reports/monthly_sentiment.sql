WITH dated AS (SELECT * FROM (${typed_reviews}) WHERE bank IS NOT NULL AND day IS NOT NULL)
SELECT month, bank, count(review_id) AS reviews, avg(score) AS avg_sentiment
FROM (SELECT DISTINCT month FROM dated) CROSS JOIN (SELECT DISTINCT bank FROM dated)
LEFT JOIN dated USING (month, bank) GROUP BY ALL
