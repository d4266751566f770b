WITH cells AS (
    SELECT bank, identified_theme, count(*) AS n, count(*) FILTER (sentiment_label = 'negative') AS negative
    FROM labelled_reviews
    WHERE bank IS NOT NULL AND identified_theme IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT own.bank, own.identified_theme, own.n, own.negative / own.n AS p, coalesce(sum(peer.n), 0)::BIGINT AS m,
        sum(peer.negative) / sum(peer.n) AS q, (own.negative + sum(peer.negative)) / (own.n + sum(peer.n)) AS r
    FROM cells own LEFT JOIN cells peer ON peer.identified_theme = own.identified_theme AND peer.bank <> own.bank
    GROUP BY own.bank, own.identified_theme, own.n, own.negative
)
SELECT bank, identified_theme, n AS reviews, p AS negative_share, m AS peer_reviews, q AS peer_negative_share,
    CASE WHEN r > 0 AND r < 1 THEN (p - q) / sqrt(r * (1 - r) * (1 / n + 1 / m)) END AS z
FROM shares
