SELECT strftime(clock, '%Y-%m') AS month, count(*) AS commit_count,
       count(DISTINCT contributor_id) AS active_contributors
FROM ({{dated_commits}})
GROUP BY 1
ORDER BY 1 DESC
