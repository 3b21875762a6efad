SELECT login, total_commits, first_commit, latest_commit
FROM ({{contributor_totals}})
ORDER BY total_commits DESC, login
LIMIT 10
