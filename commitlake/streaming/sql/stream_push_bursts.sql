WITH arrivals AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY repo_id ORDER BY received_at)) AS gap
    FROM (SELECT DISTINCT * FROM commit_feed WHERE repo_id IS NOT NULL AND sha IS NOT NULL)
)
SELECT repo_id, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS deliveries,
       count(DISTINCT sha) AS commit_count, count(DISTINCT contributor_id) AS contributor_count
FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY repo_id ORDER BY received_at) AS burst FROM arrivals)
GROUP BY repo_id, burst
