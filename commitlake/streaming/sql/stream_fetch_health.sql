SELECT kind, timezone('UTC', date_trunc('hour', timezone('UTC', run_at))) AS hour_start, count(*) AS responses,
       count(*) FILTER (status != 200) AS failed,
       count(*) FILTER (landed_at > run_at + INTERVAL 10 MINUTE) AS late,
       count(DISTINCT repo_id) FILTER (status != 200) AS failed_repos
FROM (
    SELECT 'repositories' AS kind, repo_id, run_at, 1 AS page, status, landed_at FROM repo_responses
    UNION SELECT 'contributors', repo_id, run_at, page, status, landed_at FROM contributor_pages
    UNION SELECT 'commits', repo_id, run_at, page, status, landed_at FROM commit_pages
    UNION SELECT 'languages', repo_id, run_at, 1, status, landed_at FROM language_responses
)
GROUP BY ALL
