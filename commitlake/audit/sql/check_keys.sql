SELECT *, count(*) AS row_count
FROM (
    SELECT 'repositories', 'id', id::VARCHAR FROM repositories
    UNION ALL SELECT 'repositories', 'full_name', full_name FROM repositories
    UNION ALL SELECT 'contributors', 'id', id::VARCHAR FROM contributors
    UNION ALL SELECT 'contributors', 'login', login FROM contributors
    UNION ALL SELECT 'commits', 'sha', sha FROM commits
    UNION ALL SELECT 'commits', 'sha', sha FROM commit_feed
    UNION ALL SELECT 'languages', 'id', id::VARCHAR FROM languages
    UNION ALL SELECT 'languages', 'repo_id,language', repo_id || ',' || language FROM languages
    UNION ALL SELECT 'sync_log', 'id', id::VARCHAR FROM sync_log
) AS held (table_name, key_columns, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
