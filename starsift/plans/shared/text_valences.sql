-- The opinion words of texts(id, text), each with its valence in context.
WITH known AS (
    SELECT t.*, lower(t.token) AS word, l.valence AS listed,
        b.weight + CASE WHEN shouted THEN 0.733e0 ELSE 0 END AS boost,
        n.phrase IS NOT NULL OR contains(lower(t.token), 'n''t') AS negates
    FROM (${text_tokens}) t
    LEFT JOIN lexicon l ON l.token = lower(t.token)
    LEFT JOIN modifiers b ON b.phrase = lower(t.token) AND b.kind = 'booster'
    LEFT JOIN modifiers n ON n.phrase = lower(t.token) AND n.kind = 'negator'
), around AS (
    SELECT *, lag(me, 1) OVER w AS b1, lag(me, 2) OVER w AS b2, lag(me, 3) OVER w AS b3,
        lead(token, 1) OVER w AS a1, lead(token, 2) OVER w AS a2
    FROM (SELECT *, {'t': token, 'free': listed IS NULL, 'boost': coalesce(boost, 0), 'no': negates} AS me FROM known)
    WINDOW w AS (PARTITION BY id ORDER BY position)
), phrases AS (
    SELECT (SELECT map_from_entries(list((phrase, weight))) FROM modifiers WHERE kind = 'idiom') AS idiom,
        (SELECT list(phrase) FROM modifiers WHERE kind = 'booster') AS boosters
), shouting AS (
    SELECT *, listed + CASE WHEN NOT shouted THEN 0 WHEN listed > 0 THEN 0.733e0 ELSE -0.733e0 END AS v0
    FROM around
    WHERE listed IS NOT NULL AND boost IS NULL AND NOT (word = 'kind' AND lower(a1) IS NOT DISTINCT FROM 'of')
), one_back AS (
    SELECT *, CASE WHEN b1.free THEN (v0 + if(v0 < 0, -1, 1) * b1.boost) * if(b1.no, -0.74e0, 1) ELSE v0 END AS v1
    FROM shouting
), two_back AS (
    SELECT *, CASE WHEN b2.free THEN (v1 + if(v1 < 0, -1, 1) * b2.boost * 0.95e0)
        * CASE WHEN b2.t = 'never' AND b1.t IN ('so', 'this') THEN 1.5e0 WHEN b2.no THEN -0.74e0 ELSE 1 END
        ELSE v1 END AS v2
    FROM one_back
), three_back AS (
    SELECT *, CASE WHEN b3.free THEN
        coalesce(
            idiom[token || ' ' || a1 || ' ' || a2], idiom[token || ' ' || a1], idiom[b1.t || ' ' || token],
            idiom[b2.t || ' ' || b1.t || ' ' || token], idiom[b2.t || ' ' || b1.t],
            idiom[b3.t || ' ' || b2.t || ' ' || b1.t], idiom[b3.t || ' ' || b2.t],
            (v2 + if(v2 < 0, -1, 1) * b3.boost * 0.9e0)
                * CASE WHEN (b3.t = 'never' AND b2.t IN ('so', 'this')) OR b1.t IN ('so', 'this') THEN 1.25e0
                    WHEN b3.no THEN -0.74e0 ELSE 1 END)
        + CASE WHEN list_has_any(boosters, [b3.t || ' ' || b2.t, b2.t || ' ' || b1.t]) THEN -0.293e0 ELSE 0 END
        ELSE v2 END AS v3
    FROM two_back, phrases
)
SELECT id, position, token,
    v3 * CASE WHEN b1.free AND lower(b1.t) = 'least' AND coalesce(lower(b2.t), '') NOT IN ('at', 'very')
        THEN -0.74e0 ELSE 1 END AS valence
FROM three_back
