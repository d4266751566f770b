WITH judged AS (
    SELECT *, CASE WHEN NOT good THEN 'corrupt' WHEN bank IS NULL THEN 'unregistered'
        WHEN lang <> 'en' THEN 'other_language' ELSE 'accepted' END AS status
    FROM (${parsed_dump_lines}) LEFT JOIN apps USING (app_id)
)
SELECT line_id, status, bank, record_id, content, score, posted_at FROM judged WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'accepted'
