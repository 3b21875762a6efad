SELECT * EXCLUDE (seq, record, reason) FROM ({{contributor_records}}) WHERE reason IS NULL
