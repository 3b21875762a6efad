SELECT ['owner_year', 'owner', 'all'][1 + grouping(owner) + grouping(year)] AS level, owner, year,
       count(*) AS commit_count, count(*) FILTER (type = 'Bot') AS bot_commits,
       count(*) - count(contributor_id) AS unattributed_commits,
       count(DISTINCT repo_id) AS repo_count, count(DISTINCT contributor_id) AS contributor_count
FROM (
    SELECT split_part(full_name, '/', 1) AS owner, year(timezone('UTC', committed_at))::INT AS year,
           repo_id, contributor_id, type
    FROM commits JOIN repositories r ON r.id = repo_id LEFT JOIN contributors c ON c.id = contributor_id
)
GROUP BY ROLLUP (owner, year)
