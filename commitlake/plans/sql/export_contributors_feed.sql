FROM ({{top_contributors}}) ORDER BY total_commits DESC, login LIMIT 20
