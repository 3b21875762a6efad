SELECT * EXCLUDE (record, reason) REPLACE (seq::BIGINT AS seq) FROM ({{commit_records}}) WHERE reason IS NULL
