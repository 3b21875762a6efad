SELECT DISTINCT *
FROM (
    SELECT 'commits', sha, unnest(['repo_id', 'contributor_id']), unnest([repo_id, contributor_id]) FROM commits
    UNION ALL
    SELECT 'commit_feed', feed_id::VARCHAR, unnest(['repo_id', 'contributor_id']), unnest([repo_id, contributor_id])
    FROM commit_feed
    UNION ALL SELECT 'languages', id::VARCHAR, 'repo_id', repo_id FROM languages
    UNION ALL SELECT 'sync_log', id::VARCHAR, 'repo_id', repo_id FROM sync_log
) AS pointers (table_name, row_key, column_name, missing_id)
WHERE missing_id IS NOT NULL
  AND if(column_name = 'repo_id',
         missing_id NOT IN (SELECT id FROM repositories), missing_id NOT IN (SELECT id FROM contributors))
