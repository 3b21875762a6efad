SELECT repo_id, strftime(m.month, '%Y-%m') AS month,
       (row_number() OVER (PARTITION BY repo_id ORDER BY m.month))::INT AS position, commit_count, active_contributors
FROM (
    SELECT repo_id, month, count(*) AS commit_count, count(DISTINCT contributor_id) AS active_contributors
    FROM ({{dated_commits}})
    GROUP BY repo_id, month
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY month DESC) <= 18
) m
