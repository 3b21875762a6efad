SELECT login, total_commits, months_active, first_commit, latest_commit,
       ((total_commits * 200 + months_active) // nullif(2 * months_active, 0) * 0.01)::DECIMAL(20, 2)
           AS avg_commits_per_month
FROM ({{contributor_totals}})
WHERE login ILIKE '%A_O%'
