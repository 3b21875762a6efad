WITH offered AS (FROM ({{commit_records}}) WHERE seq <= 1000 AND repo_id IN (SELECT id FROM repositories)),
     authors AS (FROM contributors)
FROM ({{inserted_commits}})
