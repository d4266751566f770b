-- The registry's banks, numbered in order of their first app.
SELECT row_number() OVER (ORDER BY min((app_order, app_id))) AS bank_id,
    bank, first(app_id ORDER BY app_order, app_id) AS app_name
FROM apps GROUP BY bank
