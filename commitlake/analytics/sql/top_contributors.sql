SELECT * EXCLUDE (months_active, whole),
       ((total_commits * 20000 + whole) // (2 * whole) * 0.01)::DECIMAL(20, 2) AS commit_percentage
FROM (SELECT *, sum(total_commits) OVER () AS whole FROM ({{contributor_totals}}))
ORDER BY total_commits DESC, login
