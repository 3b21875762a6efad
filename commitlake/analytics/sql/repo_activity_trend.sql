WITH counts AS (SELECT repo_id, month, count(*) AS n FROM ({{dated_commits}}) GROUP BY ALL), calendar AS (
    SELECT repo_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counts GROUP BY repo_id
)
SELECT repo_id, month, commit_count, commit_count - lag(commit_count) OVER timeline AS month_change,
       ((sum(commit_count) OVER recent * 200 + count(*) OVER recent) // (2 * count(*) OVER recent) * 0.01)
           ::DECIMAL(20, 2) AS moving_average,
       (sum(commit_count) OVER timeline)::BIGINT AS running_total
FROM (SELECT repo_id, month, coalesce(n, 0) AS commit_count FROM calendar LEFT JOIN counts USING (repo_id, month))
WINDOW timeline AS (PARTITION BY repo_id ORDER BY month),
       recent AS (PARTITION BY repo_id ORDER BY month ROWS 2 PRECEDING)
