WITH early_responses AS (FROM repo_responses WHERE run_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
     late_responses AS (FROM repo_responses WHERE run_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
     within_limit AS (FROM ({{commit_records}}) WHERE seq <= 1000),
     early_runs AS (WITH repo_responses AS (FROM early_responses) FROM ({{good_runs}})),
     early_repositories AS (WITH repo_responses AS (FROM early_responses) FROM ({{load_repositories}})),
     early_authors AS (WITH runs AS (FROM early_runs) FROM ({{synced_contributors}})),
     early_commits AS (
         WITH authors AS (FROM early_authors),
              offered AS (FROM within_limit SEMI JOIN early_runs USING (repo_id, run_at))
         FROM ({{inserted_commits}})
     ),
     late_runs AS (
         WITH repo_responses AS (FROM late_responses), repositories AS (FROM early_repositories)
         FROM ({{good_runs}})
     ),
     late_commits AS (
         WITH contributors AS (FROM early_authors), runs AS (FROM late_runs),
              authors AS ({{synced_contributors}}),
              offered AS (FROM within_limit SEMI JOIN late_runs USING (repo_id, run_at))
         FROM ({{inserted_commits}}) ANTI JOIN early_commits USING (sha)
     ),
     added AS (FROM early_commits UNION ALL FROM late_commits),
     logged AS (SELECT repo_id, synced_at AS run_at FROM sync_log),
     all_runs AS (FROM logged UNION ALL ((FROM early_runs UNION FROM late_runs) EXCEPT FROM logged))
SELECT sha, repo_id, contributor_id, inserted_at, contributor_total, logged_runs
FROM added
LEFT JOIN (
    SELECT contributor_id, count(*)::INT AS contributor_total FROM (FROM commits UNION ALL FROM added) GROUP BY ALL
) USING (contributor_id)
JOIN (SELECT repo_id, count(*) AS logged_runs FROM all_runs GROUP BY ALL) USING (repo_id)
