SELECT line_id, record_id, app_id, country, content, score, posted_at, bank, 'Google Play' AS source
FROM (${parsed_dump_lines}) JOIN apps USING (app_id)
WHERE good AND NOT failed AND lang = 'en'
