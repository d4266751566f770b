SELECT * FROM (${bank_summary})
