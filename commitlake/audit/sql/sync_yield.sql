WITH homes AS (
    SELECT first(id ORDER BY synced_at, id) AS id
    FROM commits c JOIN sync_log l ON l.repo_id = c.repo_id AND synced_at >= inserted_at
    GROUP BY sha
)
SELECT l.id, repo_id, synced_at, commits_fetched, count(h.id) AS commits_inserted,
       if(commits_fetched IS NULL, NULL, greatest(commits_fetched - count(h.id), 0)) AS commits_refetched
FROM sync_log l LEFT JOIN homes h ON h.id = l.id
GROUP BY l.id, repo_id, synced_at, commits_fetched
