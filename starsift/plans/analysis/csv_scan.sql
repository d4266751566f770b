SELECT record_seq, review, rating, date, bank, source FROM (${parsed_csv_records}) WHERE kind = 'parsed'
