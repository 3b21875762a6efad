SELECT login, timezone('UTC', d.month::TIMESTAMP) AS month, count(*) AS monthly_commits,
       (sum(count(*)) OVER (PARTITION BY login ORDER BY d.month))::BIGINT AS running_total
FROM ({{dated_commits}}) d JOIN contributors ON id = contributor_id
GROUP BY login, d.month
ORDER BY 1, 2
