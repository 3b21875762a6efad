SELECT language, month, sum(weight) AS weighted_commits, count(DISTINCT repo_id) AS repo_count,
       count(DISTINCT contributor_id) AS contributor_count
FROM ({{dated_commits}})
JOIN (SELECT *, bytes / sum(bytes) OVER (PARTITION BY repo_id) AS weight FROM languages WHERE bytes > 0) USING (repo_id)
GROUP BY ALL
