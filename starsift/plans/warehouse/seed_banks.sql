SELECT *, false AS is_new FROM banks
UNION ALL
SELECT (SELECT coalesce(max(bank_id), 0) FROM banks) + row_number() OVER (ORDER BY bank_id), bank, app_name, true
FROM (${registry_banks}) WHERE bank NOT IN (SELECT bank_name FROM banks)
