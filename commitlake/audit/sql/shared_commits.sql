WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS listed_commits
    FROM (SELECT DISTINCT repo_id, sha FROM ({{parse_commits}}))
)
SELECT l.repo_id, c.repo_id AS owner_repo_id, count(*) AS shared_commits, listed_commits,
       ((count(*) * 20000 + listed_commits) // (2 * listed_commits) * 0.01)::DECIMAL(20, 2) AS shared_percentage
FROM listed l JOIN commits c ON c.sha = l.sha AND c.repo_id != l.repo_id
GROUP BY l.repo_id, c.repo_id, listed_commits
