SELECT strftime(timezone('UTC', committed_at), '%Y-%m') AS month, count(*) AS commit_count,
       count(*) FILTER (added) AS streamed_commits, count(DISTINCT contributor_id) AS active_contributors
FROM (SELECT *, false AS added FROM commits UNION ALL SELECT *, true FROM ({{feed_commits}}))
WHERE committed_at IS NOT NULL
GROUP BY ALL
