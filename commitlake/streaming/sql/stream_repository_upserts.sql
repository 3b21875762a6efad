SELECT DISTINCT ON (id) id AS repo_id, stars, forks, open_issues, updated_at,
       coalesce(run_at, last_synced_at) AS last_synced_at
FROM (FROM repositories UNION ALL BY NAME FROM ({{parse_repositories}}))
ORDER BY id, run_at DESC NULLS LAST
