-- The number of commits of each person in each repository.
SELECT contributor_id, repo_id, count(*) AS n
FROM commits
WHERE contributor_id IS NOT NULL AND contributor_id NOT IN (SELECT id FROM contributors WHERE type = 'Bot')
GROUP BY ALL
