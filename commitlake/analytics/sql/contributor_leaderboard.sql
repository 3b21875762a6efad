SELECT (row_number() OVER (ORDER BY total_commits DESC, login))::INT AS rank, login, total_commits,
       commit_percentage || '%' AS share,
       coalesce(strftime(timezone('UTC', first_commit), '%Y-%m-%d'), '—') AS first_commit,
       coalesce(strftime(timezone('UTC', latest_commit), '%Y-%m-%d'), '—') AS latest_commit, commit_percentage
FROM ({{top_contributors}})
QUALIFY rank <= 15
