SELECT (row_number() OVER (ORDER BY month))::INT AS position, month, commit_count
FROM (FROM ({{monthly_commits}}) ORDER BY month DESC LIMIT 18)
