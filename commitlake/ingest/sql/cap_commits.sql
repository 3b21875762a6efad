SELECT repo_id, run_at, page, pos, if(json_type(record, '$.sha') = 'VARCHAR', sha, NULL) AS sha, reason
FROM ({{commit_records}})
WHERE seq <= 1000
