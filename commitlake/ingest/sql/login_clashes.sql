-- The contributor records in `accounts`, with name_clash as a further reason.
WITH claims AS (
    SELECT login, first(id ORDER BY run_at, repo_id, page, pos) AS id FROM accounts WHERE reason IS NULL GROUP BY login
)
SELECT a.* REPLACE (coalesce(reason, if(a.id != coalesce(s.id, c.id), 'name_clash', NULL)) AS reason)
FROM accounts a LEFT JOIN contributors s ON s.login = a.login LEFT JOIN claims c ON c.login = a.login
