SELECT r.id AS repo_id, count(l.id) AS runs, count(*) FILTER (commits_fetched >= 1000) AS limited_runs,
       count(*) FILTER (commits_fetched = 0) AS empty_runs, max(synced_at) AS last_run,
       max(gap) // 1000000 AS longest_gap_seconds,
       coalesce(max(synced_at) < TIMESTAMPTZ '2025-06-01 00:00:00+00', true) AS overdue
FROM repositories r LEFT JOIN (
    SELECT *, epoch_us(synced_at) - epoch_us(lag(synced_at) OVER (PARTITION BY repo_id ORDER BY synced_at)) AS gap
    FROM sync_log
) l ON l.repo_id = r.id
GROUP BY r.id
