SELECT kind, repo_id, run_at, page, pos, seq, kind != 'commits' OR seq <= 1000 AS within_limit,
       if(json_type(record, path) = 'VARCHAR', record ->> path, NULL) AS record_key, record::VARCHAR AS record
FROM (
    SELECT 'contributors' AS kind, '$.login' AS path, * FROM ({{contributor_records}})
    UNION ALL BY NAME
    SELECT 'commits' AS kind, '$.sha' AS path, * FROM ({{commit_records}})
)
