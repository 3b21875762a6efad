SELECT * EXCLUDE (record, reason) FROM ({{repository_records}}) WHERE reason IS NULL
