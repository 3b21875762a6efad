SELECT contributor_id, login, count(*)::INT AS total_commits
FROM (FROM commits UNION ALL FROM ({{feed_commits}})) JOIN contributors ON id = contributor_id
GROUP BY ALL
