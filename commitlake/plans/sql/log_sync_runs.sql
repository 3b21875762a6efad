-- Without ids.
SELECT repo_id, run_at AS synced_at, least(coalesce(c.n, 0), 1000)::INT AS commits_fetched,
       coalesce(a.n, 0)::INT AS contributors_fetched
FROM ({{good_runs}}) r
LEFT JOIN (SELECT repo_id, run_at, count(*) AS n FROM ({{commit_records}}) GROUP BY ALL) c USING (repo_id, run_at)
LEFT JOIN (SELECT repo_id, run_at, count(*) AS n FROM ({{contributor_records}}) GROUP BY ALL) a USING (repo_id, run_at)
WHERE NOT EXISTS (FROM sync_log l WHERE l.repo_id = r.repo_id AND l.synced_at = r.run_at)
