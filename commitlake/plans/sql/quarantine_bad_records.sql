WITH accounts AS ({{contributor_records}})
SELECT kind, repo_id, run_at, page, pos, reason, record::VARCHAR AS record
FROM (
    SELECT 'repositories' AS kind, * FROM ({{repository_clashes}})
    UNION ALL BY NAME SELECT 'contributors' AS kind, * FROM ({{login_clashes}})
    UNION ALL BY NAME SELECT 'commits' AS kind, * FROM ({{commit_records}})
    UNION ALL BY NAME SELECT 'languages' AS kind, * FROM ({{language_records}})
)
WHERE reason != 'anonymous'
