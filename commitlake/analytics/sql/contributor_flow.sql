WITH active AS (
    SELECT DISTINCT repo_id, contributor_id, month, min(month) OVER (PARTITION BY repo_id, contributor_id) AS joined
    FROM ({{dated_commits}}) WHERE contributor_id IS NOT NULL
), carried AS (
    SELECT repo_id, contributor_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
)
SELECT repo_id, month, count(*) FILTER (joined = month) AS new_count,
       count(*) FILTER (joined < month AND was_active) AS retained_count,
       count(*) FILTER (joined < month AND was_active IS NULL) AS returning_count,
       count(*) FILTER (joined IS NULL) AS lapsed_count
FROM active FULL JOIN carried USING (repo_id, contributor_id, month)
GROUP BY ALL
