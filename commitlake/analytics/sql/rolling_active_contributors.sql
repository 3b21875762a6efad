WITH active AS (SELECT repo_id, contributor_id, clock::DATE AS day, count(*) AS n FROM ({{dated_commits}}) GROUP BY ALL)
SELECT d.repo_id, d.day, d.commit_count,
       count(DISTINCT contributor_id) FILTER (d.day - a.day < 7) AS active_7d,
       count(DISTINCT contributor_id) FILTER (d.day - a.day < 30) AS active_30d,
       count(DISTINCT contributor_id) AS active_90d
FROM (SELECT repo_id, day, sum(n)::BIGINT AS commit_count FROM active GROUP BY ALL) d
JOIN active a ON a.repo_id = d.repo_id AND a.day BETWEEN d.day - 89 AND d.day
GROUP BY ALL
