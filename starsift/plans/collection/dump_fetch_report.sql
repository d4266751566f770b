SELECT app_id, bank IS NOT NULL AS registered,
    count(DISTINCT dump_name) AS dumps,
    count(DISTINCT dump_name) FILTER (failed) AS failed_dumps,
    count(*) FILTER (failed) AS lost_lines,
    count(*) FILTER (NOT failed AND good) AS good_lines,
    count(*) FILTER (NOT failed AND NOT good) AS corrupt_lines
FROM (${parsed_dump_lines}) FULL JOIN apps USING (app_id)
GROUP BY ALL
