WITH repositories AS (SELECT 0::BIGINT AS id, '' AS full_name WHERE false),
     contributors AS (SELECT 0::BIGINT AS id, '' AS login WHERE false),
     commits AS (SELECT '' AS sha WHERE false),
     runs AS ({{good_runs}}),
     authors AS ({{synced_contributors}}),
     offered AS (FROM ({{commit_records}}) SEMI JOIN runs USING (repo_id, run_at))
SELECT contributor_id, login, count(*)::INT AS total_commits
FROM ({{inserted_commits}}) JOIN authors ON id = contributor_id
GROUP BY ALL
