SELECT contributor_id, login, count(*)::INT AS total_commits
FROM commits JOIN contributors ON id = contributor_id
GROUP BY ALL
