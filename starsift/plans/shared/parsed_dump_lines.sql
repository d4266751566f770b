-- Dump lines with their decoded values, whether each is good, and whether its dump has failed.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM dump_lines
), decoded AS (
    SELECT *, object ->> 'record_id' AS record_id, object ->> 'content' AS content,
        CASE WHEN json_type(object, '$.score') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'score' AS INTEGER) END AS score,
        CASE WHEN regexp_full_match(object ->> 'at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND (object ->> 'at') NOT LIKE '0000%'
            THEN try_strptime(object ->> 'at', '%Y-%m-%d %H:%M:%S') END AS posted_at
    FROM objects
)
SELECT *,
    record_id IS NOT NULL
        AND (score IS NOT NULL OR (object ->> 'score') IS NULL)
        AND (posted_at IS NOT NULL OR (object ->> 'at') IS NULL) AS good,
    bool_or((object ->> 'error') IS NOT NULL) OVER (PARTITION BY dump_name) AS failed
FROM decoded
