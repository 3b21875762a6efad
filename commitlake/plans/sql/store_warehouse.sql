SELECT table_name, repo_id, count(*) AS row_count, min(moment) AS earliest, max(moment) AS latest,
       coalesce(sum(length(content)), 0)::BIGINT AS text_chars
FROM (
    SELECT 'repositories', id, last_synced_at, description FROM repositories
    UNION ALL SELECT 'contributors', NULL, NULL, login FROM contributors
    UNION ALL SELECT 'commits', repo_id, committed_at, message FROM commits
    UNION ALL SELECT 'languages', repo_id, NULL, language FROM languages
    UNION ALL SELECT 'sync_log', repo_id, synced_at, NULL FROM sync_log
) AS cells (table_name, repo_id, moment, content)
GROUP BY ALL
