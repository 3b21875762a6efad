WITH runs AS ({{good_runs}}),
     authors AS ({{synced_contributors}}),
     offered AS (FROM ({{commit_records}}) SEMI JOIN runs USING (repo_id, run_at) WHERE seq <= 1000),
     sizes AS (FROM ({{parse_languages}}) SEMI JOIN runs USING (repo_id, run_at)),
     all_commits AS (FROM commits UNION ALL FROM ({{inserted_commits}})),
     all_languages AS ({{merged_languages}}),
     all_runs AS (SELECT repo_id FROM sync_log UNION ALL SELECT repo_id FROM ({{log_sync_runs}}))
SELECT r.id AS repo_id, full_name, stars, last_synced_at,
       (SELECT count(*) FROM all_commits c WHERE c.repo_id = r.id) AS total_commits,
       (SELECT count(DISTINCT contributor_id) FROM all_commits c WHERE c.repo_id = r.id) AS total_contributors,
       (SELECT sum(bytes)::BIGINT FROM all_languages l WHERE l.repo_id = r.id) AS language_bytes,
       (SELECT count(*) FROM all_runs l WHERE l.repo_id = r.id) AS logged_runs
FROM ({{load_repositories}}) r
