WITH cells (table_name, row_key, column_name, content, required, max_length) AS (
    SELECT 'repositories', id::VARCHAR, unnest(['id', 'name', 'full_name', 'url', 'default_branch']),
           unnest([id::VARCHAR, name, full_name, url, default_branch]),
           unnest([true, true, true, false, false]), unnest([NULL, 255, 255, 500, 100])
    FROM repositories
    UNION ALL
    SELECT 'contributors', id::VARCHAR, unnest(['id', 'login', 'avatar_url', 'profile_url', 'type']),
           unnest([id::VARCHAR, login, avatar_url, profile_url, type]),
           unnest([true, true, false, false, false]), unnest([NULL, 255, 500, 500, 50])
    FROM contributors
    UNION ALL
    SELECT origin, row_key, unnest(['sha', 'repo_id', 'author_name', 'author_email']),
           unnest([sha, repo_id::VARCHAR, author_name, author_email]),
           unnest([true, true, false, false]), unnest([40, NULL, 255, 255])
    FROM (
        SELECT 'commits' AS origin, sha AS row_key, * FROM commits
        UNION ALL BY NAME SELECT 'commit_feed' AS origin, feed_id::VARCHAR AS row_key, * FROM commit_feed
    )
    UNION ALL
    SELECT 'languages', id::VARCHAR, unnest(['id', 'repo_id', 'language']),
           unnest([id::VARCHAR, repo_id::VARCHAR, language]), true, unnest([NULL, NULL, 100])
    FROM languages
    UNION ALL
    SELECT 'sync_log', id::VARCHAR, unnest(['id', 'repo_id']), unnest([id::VARCHAR, repo_id::VARCHAR]), true, NULL
    FROM sync_log
)
SELECT DISTINCT table_name, row_key, column_name, if(content IS NULL, 'not_null', 'max_length') AS rule,
       length(content)::INT AS actual_length
FROM cells
WHERE required AND content IS NULL OR length(content) > max_length
